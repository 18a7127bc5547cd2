SELECT
    key_name,
    key,
    listings,
    count(amount) AS order_count,
    coalesce(round(sum((amount - (amount * 10) / 100)::DECIMAL(38, 6) * (listings - 1) * sales), 2), 0)
        ::DOUBLE AS extra_revenue
FROM (
    SELECT 'customer_id' AS key_name, customer_id AS key, count(*) AS listings
    FROM dim_customers GROUP BY ALL
    UNION ALL
    SELECT 'product_id', product_id, count(*) FROM dim_products GROUP BY ALL
)
LEFT JOIN (
    SELECT 'product_id' AS key_name, product_id AS key, amount, 1 AS sales FROM accepted_orders
    UNION ALL
    SELECT 'customer_id', customer_id, amount, count(*) FROM fact_sales GROUP BY order_id, 2, 3
) USING (key_name, key)
WHERE listings > 1
GROUP BY key_name, key, listings
