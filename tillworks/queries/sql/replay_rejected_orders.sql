SELECT *, reject_reason IS NULL AS recovered
FROM (
    SELECT
        seq, order_id, customer_id,
        CASE
            WHEN (customer_id IN (SELECT customer_id FROM merge_customer_edits)) IS NOT TRUE
                THEN reject_reason
            WHEN written_quantity IS NOT NULL AND quantity IS NULL THEN 'quantity is invalid'
            WHEN quantity < 0 THEN 'Quantity less than Zero'
            WHEN amount IS NULL OR amount < 0 THEN 'amount is invalid'
            WHEN order_date IS NULL THEN 'invalid date'
            WHEN amount_usd IS NULL THEN 'invalid currency'
            WHEN product_id NOT IN (SELECT product_id FROM dim_products) THEN 'invalid product_id'
        END AS reject_reason
    FROM judged_orders
    JOIN (SELECT seq, quantity AS written_quantity FROM clean_orders) USING (seq)
    WHERE reject_reason = 'customer_id not present in the customer table'
)
