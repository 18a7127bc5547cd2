SELECT
    table_name,
    floor((epoch_us(arrival) - epoch_us(own_time)) / 3600e6)::BIGINT AS hours_late,
    count(*) AS row_count,
    nullif(sum(count(arrival - own_time)) OVER (
        PARTITION BY table_name ORDER BY hours_late NULLS FIRST
    ), 0) / sum(count(arrival - own_time)) OVER (PARTITION BY table_name) AS covered_share
FROM (
    SELECT 'orders' AS table_name, seq, order_date::TIMESTAMP AS own_time FROM type_orders
    UNION ALL
    SELECT 'web_events', seq, event_time FROM clean_web_events
) AS sent
ASOF LEFT JOIN (
    SELECT DISTINCT
        source,
        last_seq,
        min(received_at) OVER (PARTITION BY source ORDER BY last_seq DESC) AS arrival
    FROM (
        SELECT 'orders' AS source, * FROM order_deliveries
        UNION ALL
        SELECT 'web_events', * FROM web_deliveries
    )
) AS logged ON table_name = source AND seq <= last_seq
GROUP BY table_name, hours_late
