SELECT
    max(order_id) AS max_order_id,
    max(product_id) AS max_product_id,
    max(order_date) AS max_order_date
FROM accepted_orders
