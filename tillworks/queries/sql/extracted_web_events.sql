SELECT
    seq,
    CASE WHEN logged_at NOT IN (FROM missing_markers) THEN logged_at END AS timestamp,
    split(trim(session_field, (FROM white_space)), '=')[2] AS session,
    split(trim(customer_field, (FROM white_space)), '=')[2] AS customer_id,
    split(trim(event_field, (FROM white_space)), '=')[2] AS event,
    split(trim(product_field, (FROM white_space)), '=')[2] AS product_id
FROM raw_web_events
