SELECT
    order_id,
    original.seq AS first_seq,
    original.reject_reason AS first_reason,
    min(later.seq) AS valid_seq,
    arg_min(later.amount_usd, later.seq) AS amount_usd
FROM judged_orders AS original
JOIN judged_orders AS later USING (order_id)
WHERE original.reject_reason != 'duplicate order_id'
    AND later.customer_id IN (SELECT customer_id FROM dim_customers)
    AND later.product_id IN (SELECT product_id FROM dim_products)
    AND (later.quantity >= 0 OR later.seq IN (SELECT seq FROM clean_orders WHERE quantity IS NULL))
    AND later.amount >= 0
    AND later.amount_usd IS NOT NULL
    AND later.order_date IS NOT NULL
GROUP BY ALL
