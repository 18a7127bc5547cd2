SELECT seq, customer_id, name, email, signup_date, address.city, address.country, is_premium
FROM raw_customers
