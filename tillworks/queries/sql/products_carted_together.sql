WITH carts AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (
        SELECT DISTINCT customer_id, session, product_id
        FROM accepted_web_events
        WHERE event = 'add_to_cart' AND session IS NOT NULL
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS carts_both,
    a.holding AS carts_a,
    b.holding AS carts_b,
    count(*) * (SELECT count(DISTINCT (customer_id, session)) FROM carts) / (a.holding * b.holding) AS lift
FROM carts AS a
JOIN carts AS b USING (customer_id, session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 2
