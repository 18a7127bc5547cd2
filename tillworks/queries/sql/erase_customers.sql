SELECT
    table_name,
    count(held_in) AS rows_before,
    count(deleted_id) AS rows_affected,
    count(DISTINCT deleted_id) AS customers_affected,
    rows_before - if(table_name = 'fact_sales', 0, rows_affected) AS rows_after,
    rows_after - (count(customer_id) - rows_affected) AS anonymous_rows
FROM unnest([
    'dim_customers', 'feature_customers', 'fact_sales', 'clean_web_events', 'reject_ledger'
]) AS copies(table_name)
LEFT JOIN (
    SELECT 'dim_customers' AS held_in, customer_id FROM dim_customers
    UNION ALL SELECT 'feature_customers', customer_id FROM feature_customers
    UNION ALL SELECT 'fact_sales', customer_id FROM fact_sales
    UNION ALL SELECT 'clean_web_events', customer_id FROM clean_web_events
    UNION ALL SELECT 'reject_ledger', customer_id FROM reject_ledger
) ON held_in = table_name
LEFT JOIN deleted_customers ON deleted_id = customer_id
GROUP BY table_name
