SELECT * EXCLUDE seq FROM accepted_products
