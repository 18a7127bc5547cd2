SELECT
    table_name,
    reject_reason,
    count(*) AS rejected_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS source_share,
    min(row_number) AS first_row_number
FROM all_verdicts
GROUP BY table_name, reject_reason
QUALIFY reject_reason IS NOT NULL
