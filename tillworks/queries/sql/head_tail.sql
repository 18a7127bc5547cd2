WITH numbered AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS row_number, * EXCLUDE seq FROM clean_orders
)
(SELECT 'head' AS side, * FROM numbered ORDER BY row_number LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM numbered ORDER BY row_number DESC LIMIT 5)
