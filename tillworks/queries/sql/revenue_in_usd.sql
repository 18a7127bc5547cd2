SELECT
    orders.currency,
    price_tier,
    CASE WHEN unit_price_usd < 10 THEN 'Low' WHEN unit_price_usd < 100 THEN 'Medium' ELSE 'High' END
        AS usd_tier,
    count(*) AS order_count,
    round(sum((amount - (amount * 10) / 100)::DECIMAL(38, 6)), 2)::DOUBLE AS reported_revenue,
    round(sum((amount_usd - (amount_usd * 10) / 100)::DECIMAL(38, 6)), 2)::DOUBLE AS revenue_usd
FROM accepted_orders AS orders
JOIN dim_products USING (product_id)
GROUP BY ALL
