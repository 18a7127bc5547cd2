SELECT * REPLACE (
    upper(order_id) AS order_id,
    upper(customer_id) AS customer_id,
    upper(product_id) AS product_id,
    upper(currency) AS currency
)
FROM (SELECT seq, trim(COLUMNS(* EXCLUDE seq), (FROM white_space)) FROM extracted_orders)
