SELECT
    seq,
    upper(product_id) AS product_id,
    array_to_string(list_transform(
        regexp_extract_all(COLUMNS(['product_name', 'category']), '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS '\0',
    unit_price,
    upper(stripped.currency) AS currency,
    round_even(unit_price * rate * 100, 0) / 100 AS unit_price_usd,
    CASE WHEN unit_price < 10 THEN 'Low' WHEN unit_price < 100 THEN 'Medium' ELSE 'High' END AS price_tier,
    CASE
        WHEN product_id IS NULL THEN ' Missing values in : product_id'
        WHEN rate IS NULL THEN 'invalid currency'
    END AS reject_reason
FROM (
    SELECT seq, unit_price, trim(COLUMNS(* EXCLUDE (seq, unit_price)), (FROM white_space))
    FROM extracted_products
) AS stripped
LEFT JOIN current_rates ON current_rates.currency = upper(stripped.currency)
