SELECT column_name, unnest(counts)
FROM (
    SELECT {
        'distinct_count': count(DISTINCT COLUMNS(* EXCLUDE seq)),
        'repeat_rows': count(*) - count(DISTINCT [COLUMNS(* EXCLUDE seq)])
    }
    FROM clean_orders
)
UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
