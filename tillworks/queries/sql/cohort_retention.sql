WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM accepted_orders
        GROUP BY customer_id
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM accepted_orders
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
