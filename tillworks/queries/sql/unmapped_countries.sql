SELECT country AS spelling, count(*) AS records
FROM clean_customers
WHERE customer_id IS NOT NULL AND country NOT IN (SELECT spelling FROM country_spellings)
GROUP BY country
