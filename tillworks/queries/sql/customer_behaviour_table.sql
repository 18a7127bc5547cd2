SELECT * EXCLUDE (unpurchased_sessions, unpurchased_rate)
FROM (
    SELECT
        customer_id,
        count(*) AS total_orders,
        sum(amount_usd) AS total_spend_usd,
        avg(amount_usd) AS avg_order_value,
        round_even(count(*) FILTER (is_returned) / count(*) * 100 * 100, 0) / 100 || '%' AS return_rate,
        max(order_date) AS max_order_date,
        DATE '2025-07-01' - max(order_date) AS days_since_last_order
    FROM (SELECT DISTINCT * EXCLUDE price_tier FROM fact_sales)
    GROUP BY customer_id
)
LEFT JOIN cart_abandon_rate USING (customer_id)
