SELECT
    table_name, row_number, reject_reason, order_id, customer_id, product_id,
    record::VARCHAR AS record
FROM all_verdicts
WHERE reject_reason IS NOT NULL
