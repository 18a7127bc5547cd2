SELECT
    seq, session, customer_id,
    row_number() OVER (ORDER BY customer_id ASC NULLS LAST, seq) - 1 AS ascending_position,
    row_number() OVER (ORDER BY customer_id DESC NULLS LAST, seq) - 1 AS descending_position
FROM clean_web_events
