SELECT
    seq,
    CASE WHEN quantity SIMILAR TO '[+-]?\d+' THEN try_cast(quantity AS BIGINT) END AS quantity,
    CASE WHEN amount SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(amount AS DOUBLE))
        THEN try_cast(amount AS DOUBLE) END AS amount,
    CASE
        WHEN contains(order_date, '0000') THEN NULL
        WHEN order_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(order_date, '%Y-%m-%d')
        WHEN order_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(order_date, '%d/%m/%Y')
        WHEN order_date SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(order_date, '%m-%d-%Y')
    END::DATE AS order_date
FROM clean_orders
