SELECT
    product_id,
    count(events) AS visits,
    count(*) FILTER (list_contains(events, 'add_to_cart')) AS cart_visits,
    count(*) FILTER (list_contains(events, 'remove_from_cart')) AS removal_visits,
    count(*) FILTER (list_contains(events, 'purchase')) AS purchase_visits,
    count(*) FILTER (list_has_all(events, ['add_to_cart', 'purchase'])) AS converted_visits,
    converted_visits / nullif(cart_visits, 0) AS conversion_rate
FROM (SELECT DISTINCT product_id FROM dim_products)
LEFT JOIN (
    SELECT product_id, list(event) AS events
    FROM accepted_web_events
    WHERE session IS NOT NULL
    GROUP BY product_id, customer_id, session
) USING (product_id)
GROUP BY product_id
