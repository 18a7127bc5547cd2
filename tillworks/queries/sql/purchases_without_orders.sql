SELECT
    logged.seq, logged.customer_id, logged.product_id, event_time::DATE AS event_date,
    count(reject_reason) AS rejected_matches
FROM accepted_web_events AS logged
LEFT JOIN judged_orders AS placed
    ON placed.customer_id = logged.customer_id
    AND placed.product_id = logged.product_id
    AND abs(order_date - event_time::DATE) <= 1
WHERE event = 'purchase' AND event_time IS NOT NULL
GROUP BY ALL
HAVING count(placed.seq) = count(reject_reason)
