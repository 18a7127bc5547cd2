SELECT
    'total_revenue' AS visual, 'all' AS label, total_revenue AS value,
    format('${:,.2f}', total_revenue) AS display, 1 AS sort_order
FROM total_revenue
UNION ALL
SELECT 'return_rate', 'all', return_rate, return_rate || ' %', 1 FROM return_rate
UNION ALL
SELECT 'revenue_by_tier', *, NULL, row_number() OVER (ORDER BY revenue, price_tier)::INTEGER
FROM revenue_by_tier
UNION ALL
SELECT
    'revenue_by_country', coalesce(country, 'unknown') AS label, sum(net_revenue), NULL,
    row_number() OVER (ORDER BY round(sum(net_revenue::DECIMAL(38, 6)), 2), label)::INTEGER
FROM fact_sales
JOIN dim_customers USING (customer_id)
GROUP BY label
UNION ALL
SELECT
    'revenue_over_time', order_date::VARCHAR, revenue, NULL,
    row_number() OVER (ORDER BY order_date)::INTEGER
FROM revenue_over_time
