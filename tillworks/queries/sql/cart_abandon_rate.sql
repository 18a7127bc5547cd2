SELECT
    customer_id,
    count(*) AS sessions_count,
    count(*) FILTER (has_cart) AS sessions_with_cart,
    count(*) FILTER (abandoned) AS abandoned_sessions,
    abandoned_sessions / nullif(sessions_with_cart, 0) AS abandoned_rate,
    count(*) FILTER (has_cart AND NOT list_contains(events, 'purchase')) AS unpurchased_sessions,
    unpurchased_sessions / nullif(sessions_with_cart, 0) AS unpurchased_rate
FROM session_cart_removal
GROUP BY customer_id
