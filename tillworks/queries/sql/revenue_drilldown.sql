SELECT
    coalesce(month, 'all') AS order_month,
    coalesce(home, 'all') AS country,
    coalesce(price_tier, 'all') AS price_tier,
    count(*) AS order_count,
    count(*) FILTER (is_returned) AS returned_count,
    round(sum(net_revenue::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
FROM (
    SELECT *, strftime(order_date, '%Y-%m') AS month, coalesce(country, 'unknown') AS home
    FROM fact_sales
    JOIN dim_customers USING (customer_id)
)
GROUP BY CUBE (month, home, price_tier)
HAVING count(*) > 0
