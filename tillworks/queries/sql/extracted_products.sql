SELECT
    seq,
    CASE WHEN COLUMNS(* EXCLUDE (seq, unit_price)) NOT IN (FROM missing_markers)
        THEN COLUMNS(* EXCLUDE (seq, unit_price)) END,
    CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price
FROM raw_products
