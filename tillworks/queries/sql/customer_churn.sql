SELECT
    country,
    count(*) AS buyers,
    count(*) FILTER (DATE '2025-07-01' - latest > 90) AS churned,
    churned / buyers AS churn_rate
FROM (
    SELECT customer_id, max(order_date) AS latest
    FROM accepted_orders
    WHERE order_date < DATE '2025-07-01'
    GROUP BY customer_id
)
JOIN (SELECT customer_id, first(country ORDER BY seq) AS country FROM accepted_customers GROUP BY ALL)
    USING (customer_id)
GROUP BY country
