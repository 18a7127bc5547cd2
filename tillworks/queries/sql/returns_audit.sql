SELECT
    claims.seq,
    order_id,
    CASE
        WHEN (order_id IN (SELECT order_id FROM clean_orders)) IS NOT TRUE THEN 'unknown order'
        WHEN order_date IS NULL THEN 'rejected order'
        WHEN row_number() OVER (PARTITION BY order_id ORDER BY claims.seq) > 1 THEN 'repeat'
        WHEN return_date IS NULL THEN 'undated'
        WHEN return_date < order_date THEN 'before order'
        ELSE 'ok'
    END AS status,
    (return_date - order_date)::INTEGER AS lag_days
FROM dated_returns AS claims
LEFT JOIN accepted_orders USING (order_id)
