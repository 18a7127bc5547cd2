SELECT
    order_id, product_id, quantity, amount_usd,
    CASE
        WHEN amount_usd < min(listed_usd) THEN min(listed_usd)
        WHEN amount_usd > max(listed_usd) THEN max(listed_usd)
    END AS expected_usd,
    amount_usd - expected_usd AS gap_usd
FROM (
    SELECT orders.*, round_even(quantity * (unit_price * rates.rate) * 100, 0) / 100 AS listed_usd
    FROM accepted_orders AS orders
    JOIN dim_products AS products USING (product_id)
    JOIN current_rates AS rates ON rates.currency = products.currency
)
GROUP BY order_id, product_id, quantity, amount_usd
HAVING abs(gap_usd) > abs(expected_usd) * 0.05
