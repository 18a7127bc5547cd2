SELECT
    country,
    is_premium,
    count(*) AS order_count,
    sum(amount_usd) AS amount_usd_sum,
    avg(amount_usd) AS amount_usd_mean,
    avg(quantity) AS quantity_mean
FROM fact_sales
JOIN dim_customers USING (customer_id)
WHERE country IS NOT NULL AND is_premium IS NOT NULL
GROUP BY country, is_premium
