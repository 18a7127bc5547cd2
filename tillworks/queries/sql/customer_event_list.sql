SELECT customer_id, list(event ORDER BY seq) AS events, count(*) AS event_count
FROM clean_web_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
