SELECT
    customer_id, session, has_cart,
    list_contains(events, 'purchase') AS has_purchase,
    has_cart AND NOT has_purchase AS abandoned
FROM session_cart_removal
