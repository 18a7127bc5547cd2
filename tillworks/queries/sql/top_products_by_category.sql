SELECT
    product_id,
    category,
    row_number() OVER (PARTITION BY category ORDER BY sales_usd DESC, product_id)::INTEGER AS sales_rank,
    order_count,
    sales_usd
FROM (
    SELECT
        product_id,
        count(*) AS order_count,
        round(sum(amount_usd::DECIMAL(38, 6)), 2)::DOUBLE AS sales_usd
    FROM fact_sales
    GROUP BY product_id
)
JOIN product_categories USING (product_id)
QUALIFY sales_rank <= 5
