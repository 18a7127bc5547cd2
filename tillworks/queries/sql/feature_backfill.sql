WITH snapshots AS (
    SELECT generate_series::DATE AS snapshot_date
    FROM generate_series(DATE '2024-02-01', DATE '2025-07-01', INTERVAL 1 MONTH)
)
SELECT *
FROM (
    SELECT
        snapshot_date,
        customer_id,
        count(*) AS total_orders,
        sum(amount_usd) AS total_spend_usd,
        avg(amount_usd) AS avg_order_value,
        round_even(count(*) FILTER (returned < snapshot_date) / count(*) * 100, 0) / 100
            AS return_rate,
        snapshot_date - max(order_date) AS days_since_last_order
    FROM snapshots
    JOIN fact_sales ON order_date < snapshot_date
    LEFT JOIN (
        SELECT order_id, min(return_date) AS returned FROM dated_returns GROUP BY order_id
    ) USING (order_id)
    GROUP BY snapshot_date, customer_id
)
LEFT JOIN (
    SELECT
        snapshot_date,
        customer_id,
        count(DISTINCT session) AS sessions_count,
        count(DISTINCT session) FILTER (event = 'remove_from_cart')
            / nullif(count(DISTINCT session) FILTER (event = 'add_to_cart'), 0) AS cart_abandon_rate
    FROM snapshots
    JOIN accepted_web_events ON event_time < snapshot_date
    GROUP BY snapshot_date, customer_id
) USING (snapshot_date, customer_id)
