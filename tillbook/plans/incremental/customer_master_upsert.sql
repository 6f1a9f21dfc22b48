WITH {{cleaned_tables}}
SELECT customer_id, name, country, line_no, versions FROM customers
