SELECT round(sum(net_revenue::DECIMAL(38, 6)), 2)::DOUBLE AS total_revenue FROM fact_sales
