SELECT
    table_name,
    count(seq) AS input_rows,
    count(seq) - count(reject_reason) AS accepted_rows,
    count(reject_reason) AS rejected_rows
FROM unnest(['orders', 'customers', 'products', 'returns', 'web_events']) AS sources(table_name)
LEFT JOIN all_verdicts USING (table_name)
GROUP BY table_name
