SELECT lookup, wanted, seq, order_id, customer_id
FROM (
    SELECT 'label' AS lookup, row_number() OVER (ORDER BY seq) - 1 AS wanted, seq FROM raw_orders
    UNION ALL
    SELECT 'position', row_number() OVER (ORDER BY seq) - 1, seq FROM accepted_orders
)
JOIN accepted_orders USING (seq)
WHERE wanted IN (0, 2, 500)
