SELECT
    order_id, order_date, currency, amount_usd, as_of AS rate_as_of,
    round_even(amount * rate * 100, 0) / 100 AS dated_amount_usd
FROM (
    SELECT *, (SELECT max(as_of) FROM rate_sheets WHERE as_of <= order_date::VARCHAR) AS as_of
    FROM accepted_orders
)
LEFT JOIN rate_history USING (as_of, currency)
