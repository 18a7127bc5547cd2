SELECT
    from_event,
    to_event,
    count(*) AS step_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM (
    SELECT
        event AS from_event,
        lead(event) OVER (PARTITION BY customer_id, session ORDER BY event_time, seq) AS to_event
    FROM clean_web_events
    WHERE COLUMNS(['customer_id', 'session', 'event', 'event_time']) IS NOT NULL
)
GROUP BY from_event, to_event
