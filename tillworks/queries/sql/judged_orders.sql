SELECT
    seq, order_id, customer_id, product_id, typed.quantity, typed.amount, currency,
    round_even(typed.amount * rate * 100, 0) / 100 AS amount_usd,
    typed.order_date,
    CASE
        WHEN row_number() OVER (PARTITION BY order_id ORDER BY seq) > 1 THEN 'duplicate order_id'
        WHEN order_id IS NULL OR product_id IS NULL OR written.order_date IS NULL
            THEN ' Missing values in : ' || concat_ws(
                ' , ',
                CASE WHEN order_id IS NULL THEN 'order_id' END,
                CASE WHEN product_id IS NULL THEN 'product_id' END,
                CASE WHEN written.order_date IS NULL THEN 'order_date' END
            )
        WHEN (customer_id IN (SELECT customer_id FROM dim_customers)) IS NOT TRUE
            THEN 'customer_id not present in the customer table'
        WHEN written.quantity IS NOT NULL AND typed.quantity IS NULL THEN 'quantity is invalid'
        WHEN typed.quantity < 0 THEN 'Quantity less than Zero'
        WHEN typed.amount IS NULL OR typed.amount < 0 THEN 'amount is invalid'
        WHEN typed.order_date IS NULL THEN 'invalid date'
        WHEN rate IS NULL THEN 'invalid currency'
        WHEN product_id NOT IN (SELECT product_id FROM dim_products) THEN 'invalid product_id'
    END AS reject_reason
FROM clean_orders AS written
JOIN type_orders AS typed USING (seq)
LEFT JOIN current_rates USING (currency)
