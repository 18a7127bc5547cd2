SELECT session, count(DISTINCT customer_id) AS customer_count
FROM clean_web_events
WHERE session IS NOT NULL
GROUP BY session
HAVING customer_count > 1
