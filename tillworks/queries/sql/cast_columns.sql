SELECT
    order_id,
    quantity::DOUBLE AS units,
    order_date::VARCHAR AS order_day,
    is_returned::INTEGER AS returned
FROM fact_sales
