SELECT * FROM clean_orders WHERE COLUMNS(*) IS NOT NULL
