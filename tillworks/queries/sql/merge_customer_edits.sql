SELECT
    customer_id, name, email_present, city, country, is_premium, signup_date,
    edit_id AS last_edit_id
FROM (
    SELECT * FROM accepted_customers
    UNION ALL BY NAME
    SELECT * FROM clean_edits
    WHERE customer_id IS NOT NULL
        AND edited_at IS NOT NULL
        AND edit_kind IN ('insert', 'update', 'delete')
)
QUALIFY edit_kind IS DISTINCT FROM 'delete' AND row_number() OVER (
    PARTITION BY customer_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC, seq DESC
) = 1
