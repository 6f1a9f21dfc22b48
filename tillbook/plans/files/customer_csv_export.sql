WITH {{cleaned_tables}}
SELECT customer_id, name, country, row_number() OVER (ORDER BY customer_id) AS position
FROM customers
