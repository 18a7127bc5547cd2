SELECT customer_id, name, country FROM dim_customers WHERE starts_with(name, 'A')
