SELECT * REPLACE (
    if(is_returned, 0, amount) AS amount,
    if(is_returned, 0, amount_usd) AS amount_usd,
    if(is_returned, amount / 20, net_revenue) AS net_revenue
)
FROM (
    SELECT * REPLACE (
        if(currency = 'USD', amount, amount_usd) AS amount,
        if(currency = 'USD', net_revenue, amount_usd - (amount_usd * 10) / 100) AS net_revenue,
        'USD' AS currency
    )
    FROM fact_sales
)
WHERE coalesce(quantity, 1) >= 1 AND amount >= 5 AND order_date <= DATE '2025-06-30'
