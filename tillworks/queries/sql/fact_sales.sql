SELECT
    order_id, customer_id, product_id, quantity, amount, orders.currency, amount_usd, order_date,
    price_tier,
    amount - (amount * 10) / 100 AS net_revenue,
    order_id IN (SELECT order_id FROM clean_returns WHERE order_id IS NOT NULL) AS is_returned
FROM accepted_orders AS orders
JOIN dim_products USING (product_id)
