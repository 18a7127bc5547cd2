SELECT
    seq,
    CASE WHEN COLUMNS(* EXCLUDE seq) NOT IN (FROM missing_markers)
        THEN COLUMNS(* EXCLUDE seq) END
FROM raw_orders
