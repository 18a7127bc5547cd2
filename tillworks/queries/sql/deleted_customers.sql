SELECT customer_id AS deleted_id
FROM clean_edits
WHERE customer_id IS NOT NULL
    AND edited_at IS NOT NULL
    AND edit_kind IN ('insert', 'update', 'delete')
QUALIFY edit_kind = 'delete'
    AND row_number() OVER (PARTITION BY customer_id ORDER BY edited_at DESC, edit_id DESC) = 1
