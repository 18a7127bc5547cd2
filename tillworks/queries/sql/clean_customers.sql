SELECT
    seq,
    upper(customer_id) AS customer_id,
    array_to_string(list_transform(
        regexp_extract_all(COLUMNS(['name', 'city']), '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS '\0',
    lower(email) AS email,
    signup_date,
    lower(country) AS country,
    is_premium
FROM (
    SELECT seq, is_premium, trim(COLUMNS(* EXCLUDE (seq, is_premium)), (FROM white_space))
    FROM extracted_customers
)
