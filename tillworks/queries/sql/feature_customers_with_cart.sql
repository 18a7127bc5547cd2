SELECT *
FROM (
    SELECT
        customer_id,
        count(*) AS total_orders,
        sum(amount_usd) AS total_spend_usd,
        avg(amount_usd) AS avg_order_value,
        round_even(count(*) FILTER (is_returned) / count(*) * 100, 0) / 100 AS return_rate,
        DATE '2025-07-01' - max(order_date) AS days_since_last_order
    FROM fact_sales
    GROUP BY customer_id
)
LEFT JOIN (
    SELECT
        customer_id,
        count(DISTINCT session) AS sessions_count,
        count(DISTINCT session) FILTER (event = 'remove_from_cart')
            / nullif(count(DISTINCT session) FILTER (event = 'add_to_cart'), 0) AS cart_abandon_rate
    FROM accepted_web_events
    GROUP BY customer_id
) USING (customer_id)
