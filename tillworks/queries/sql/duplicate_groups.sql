SELECT seq, order_id, customer_id, count(*) OVER (PARTITION BY customer_id) AS group_size
FROM accepted_orders
QUALIFY group_size > 1
