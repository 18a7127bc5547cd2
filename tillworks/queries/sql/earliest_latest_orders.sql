WITH dated AS (SELECT seq, order_id, order_date FROM accepted_orders)
(SELECT 'earliest' AS side, * FROM dated ORDER BY order_date, seq LIMIT 1)
UNION ALL
(SELECT 'latest', * FROM dated ORDER BY order_date DESC, seq DESC LIMIT 1)
