SELECT * EXCLUDE customer_id FROM fact_sales
WHERE quantity IS DISTINCT FROM 0 AND (NOT is_returned OR currency = 'USD')
