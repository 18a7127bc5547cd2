SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM unnest(['quantity', 'amount', 'amount_usd', 'net_revenue']) AS names(column_name)
LEFT JOIN (
    FROM (SELECT quantity::DOUBLE AS quantity, amount, amount_usd, net_revenue FROM fact_sales)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
) USING (column_name)
GROUP BY column_name
