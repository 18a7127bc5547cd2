SELECT * EXCLUDE seq FROM accepted_customers
