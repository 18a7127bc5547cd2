SELECT
    seq,
    "timestamp",
    CASE WHEN "timestamp" SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        AND "timestamp" NOT LIKE '0000%' THEN try_cast("timestamp" AS TIMESTAMP) END AS event_time,
    session,
    upper(customer_id) AS customer_id,
    lower(event) AS event,
    upper(product_id) AS product_id
FROM (SELECT seq, trim(COLUMNS(* EXCLUDE seq), (FROM white_space)) FROM extracted_web_events)
