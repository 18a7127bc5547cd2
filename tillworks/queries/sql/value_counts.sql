SELECT
    column_name,
    value,
    count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS sort_order
FROM (
    SELECT 'currency' AS column_name, currency AS value FROM clean_orders
    UNION ALL
    SELECT 'reason', reason FROM clean_returns
    UNION ALL
    SELECT 'event', event FROM clean_web_events
)
WHERE value IS NOT NULL
GROUP BY column_name, value
