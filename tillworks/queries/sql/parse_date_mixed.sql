SELECT
    seq,
    list_filter([
        CASE WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(text, '%Y-%m-%d') END,
        CASE WHEN text SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(text, '%Y/%m/%d') END,
        CASE WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(text, '%m/%d/%Y') END,
        CASE WHEN text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(text, '%m-%d-%Y') END,
        CASE WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(text, '%d/%m/%Y') END,
        CASE WHEN text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(text, '%d-%m-%Y') END,
        CASE WHEN text SIMILAR TO '\d{8}' THEN try_strptime(text, '%Y%m%d') END
    ], lambda reading: year(reading) > 0)[1]::DATE AS lenient_date,
    order_date AS strict_date,
    lenient_date IS DISTINCT FROM strict_date AS differs
FROM (SELECT seq, regexp_replace(order_date, ' \d\d:\d\d:\d\d$', '') AS text FROM clean_orders)
JOIN type_orders USING (seq)
