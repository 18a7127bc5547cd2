SELECT (20000 * count(*) FILTER (is_returned) + count(*)) // nullif(2 * count(*), 0) / 100 AS return_rate
FROM fact_sales
