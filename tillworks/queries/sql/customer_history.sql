SELECT
    customer_id, name, email_present, city, country, is_premium, signup_date, edit_id,
    edited_at AS valid_from,
    lead(edited_at) OVER (PARTITION BY customer_id ORDER BY edited_at NULLS FIRST) AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT * FROM accepted_customers
        UNION ALL BY NAME
        SELECT * FROM clean_edits
        WHERE customer_id IS NOT NULL
            AND edited_at IS NOT NULL
            AND edit_kind IN ('insert', 'update', 'delete')
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, edited_at ORDER BY edit_id DESC, seq DESC
    ) = 1
)
QUALIFY edit_kind IS DISTINCT FROM 'delete'
