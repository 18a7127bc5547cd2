SELECT
    seq, customer_id, name, email IS NOT NULL AS email_present, city, canonical AS country,
    is_premium, signup_date
FROM clean_customers
LEFT JOIN country_spellings ON spelling = country
WHERE customer_id IS NOT NULL
