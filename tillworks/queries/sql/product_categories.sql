SELECT product_id, first(category ORDER BY seq) AS category FROM accepted_products GROUP BY ALL
