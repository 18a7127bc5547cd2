SELECT
    seq, session, customer_id, event, product_id,
    CASE
        WHEN (customer_id IN (SELECT customer_id FROM dim_customers)) IS NOT TRUE
            THEN 'customer_id not present in the customer table'
        WHEN (product_id IN (SELECT product_id FROM dim_products)) IS NOT TRUE
            THEN 'invalid product_id'
    END AS reject_reason
FROM clean_web_events
