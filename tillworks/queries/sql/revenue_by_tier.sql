SELECT price_tier, round(sum(net_revenue::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
FROM fact_sales
GROUP BY ALL
