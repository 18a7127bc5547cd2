SELECT customer_id, place // 1000 AS page, list(event ORDER BY seq) AS events
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) - 1 AS place
    FROM clean_web_events
    WHERE customer_id IS NOT NULL
)
GROUP BY ALL
