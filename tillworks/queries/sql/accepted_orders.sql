SELECT order_id, seq, customer_id, product_id, quantity, amount, currency, amount_usd, order_date
FROM judged_orders
WHERE reject_reason IS NULL
