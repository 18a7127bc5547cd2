SELECT
    seq,
    order_id,
    CASE
        WHEN contains(return_date, '0000') THEN NULL
        WHEN return_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(return_date, '%Y-%m-%d')
        WHEN return_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(return_date, '%d/%m/%Y')
        WHEN return_date SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(return_date, '%m-%d-%Y')
    END::DATE AS return_date
FROM clean_returns
WHERE order_id IS NOT NULL
