SELECT
    edit_id,
    edited_at,
    lower(edit_kind) AS edit_kind,
    upper(customer_id) AS customer_id,
    array_to_string(list_transform(
        regexp_extract_all(COLUMNS(['name', 'city']), '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS '\0',
    email IS NOT NULL AS email_present,
    canonical AS country,
    is_premium,
    signup_date
FROM (
    SELECT
        edit_id, edited_at, is_premium,
        trim(COLUMNS(* EXCLUDE (edit_id, edited_at, is_premium)), (FROM white_space))
    FROM (SELECT * EXCLUDE address, address.city, address.country FROM customer_edits)
)
LEFT JOIN country_spellings ON spelling = lower(country)
