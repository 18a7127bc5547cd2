SELECT * REPLACE (
    upper(category) AS category,
    CASE WHEN unit_price > 0 THEN price_tier ELSE 'Unpriced' END AS price_tier
)
FROM dim_products
