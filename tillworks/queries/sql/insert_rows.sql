SELECT * FROM dim_customers
UNION ALL BY NAME
SELECT customer_id, name, country FROM clean_edits
WHERE edit_kind = 'insert' AND customer_id IS NOT NULL
