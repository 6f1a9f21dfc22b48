WITH {{cleaned_tables}}
SELECT customer_id, name, country FROM customers
