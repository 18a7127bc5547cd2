SELECT
    seq, order_id, coalesce(typed.quantity, 0) AS quantity, typed.amount,
    coalesce(currency, 'UNKNOWN') AS currency
FROM clean_orders
JOIN type_orders AS typed USING (seq)
