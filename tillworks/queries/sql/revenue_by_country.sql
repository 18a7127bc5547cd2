SELECT country, round(sum(net_revenue::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
FROM fact_sales
JOIN dim_customers USING (customer_id)
GROUP BY ALL
