SELECT
    table_name,
    column_name,
    CASE column_name WHEN 'unit_price' THEN 'double' WHEN 'is_premium' THEN 'boolean' ELSE 'string' END
        AS data_type,
    count(is_row) - count(value) AS null_count,
    count(value) AS non_null_count,
    count(is_row) > count(value) AS any_null
FROM (
    SELECT table_name, is_row, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
    -- Each table gets one blank extra record, so that an empty one still names its columns.
    FROM (
        SELECT 'orders' AS table_name, is_row, to_json(record) AS record
        FROM (SELECT *, true AS is_row FROM extracted_orders UNION ALL BY NAME SELECT NULL AS is_row) AS record
        UNION ALL
        SELECT 'products' AS table_name, is_row, to_json(record) AS record
        FROM (SELECT *, true AS is_row FROM extracted_products UNION ALL BY NAME SELECT NULL AS is_row) AS record
        UNION ALL
        SELECT 'customers' AS table_name, is_row, to_json(record) AS record
        FROM (SELECT *, true AS is_row FROM extracted_customers UNION ALL BY NAME SELECT NULL AS is_row) AS record
        UNION ALL
        SELECT 'returns' AS table_name, is_row, to_json(record) AS record
        FROM (SELECT *, true AS is_row FROM extracted_returns UNION ALL BY NAME SELECT NULL AS is_row) AS record
        UNION ALL
        SELECT 'web_events' AS table_name, is_row, to_json(record) AS record
        FROM (SELECT *, true AS is_row FROM extracted_web_events UNION ALL BY NAME SELECT NULL AS is_row) AS record
    )
)
WHERE column_name NOT IN ('is_row', 'seq')
GROUP BY table_name, column_name
