SELECT
    category,
    reason,
    count(*) AS returned_orders,
    round(sum(amount_usd::DECIMAL(38, 6)), 2)::DOUBLE AS returned_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM accepted_orders
JOIN product_categories USING (product_id)
JOIN (SELECT order_id, first(reason ORDER BY seq) AS reason FROM clean_returns GROUP BY order_id)
    USING (order_id)
GROUP BY category, reason
