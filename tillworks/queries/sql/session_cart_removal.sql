SELECT
    customer_id,
    session,
    list_sort(list_distinct(list(event))) AS events,
    count(*) FILTER (event = 'add_to_cart') > 0 AS has_cart,
    count(*) FILTER (event = 'remove_from_cart') > 0 AS abandoned
FROM clean_web_events
WHERE customer_id IS NOT NULL AND session IS NOT NULL
GROUP BY customer_id, session
