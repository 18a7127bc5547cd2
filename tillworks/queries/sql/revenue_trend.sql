SELECT
    *,
    avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS average_7d,
    sum(revenue) OVER (ORDER BY order_date) AS running_total
FROM (
    SELECT order_date, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        FROM revenue_over_time
    ) AS calendar(order_date)
    LEFT JOIN revenue_over_time USING (order_date)
)
