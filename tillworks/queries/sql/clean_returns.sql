SELECT
    seq,
    upper(return_id) AS return_id,
    upper(order_id) AS order_id,
    upper(reason[1]) || lower(reason[2:]) AS reason,
    return_date,
    CASE WHEN order_id IS NULL THEN ' Missing values in : order_id' END AS reject_reason
FROM (SELECT seq, trim(COLUMNS(* EXCLUDE seq), (FROM white_space)) FROM extracted_returns)
