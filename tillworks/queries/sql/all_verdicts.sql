SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY seq) - 1 AS row_number
FROM (
    SELECT
        'orders' AS table_name, seq, reject_reason, order_id, customer_id, product_id,
        to_json(struct_pack(order_id, customer_id, product_id, quantity, amount, currency, order_date))
            AS record
    FROM clean_orders
    JOIN (SELECT seq, reject_reason FROM validate_orders) USING (seq)
    UNION ALL
    SELECT
        'web_events', seq, reject_reason, NULL, customer_id, product_id,
        to_json(struct_pack("timestamp", session, customer_id, event, product_id))
    FROM clean_web_events
    JOIN (SELECT seq, reject_reason FROM validate_web_events) USING (seq)
    UNION ALL
    SELECT
        'customers', seq, CASE WHEN customer_id IS NULL THEN ' Missing values in : customer_id' END,
        NULL, customer_id, NULL,
        to_json(struct_pack(customer_id, name, email, signup_date, city, country, is_premium))
    FROM clean_customers
    UNION ALL
    SELECT
        'products', seq, reject_reason, NULL, NULL, product_id,
        to_json(struct_pack(product_id, product_name, category, unit_price, currency))
    FROM judged_products
    UNION ALL
    SELECT
        'returns', seq, reject_reason, order_id, NULL, NULL,
        to_json(struct_pack(return_id, order_id, reason, return_date))
    FROM clean_returns
)
