SELECT * FROM clean_orders
WHERE currency IN ('EUR', 'GBP') AND (quantity IS NULL OR quantity NOT IN ('0', '1'))
