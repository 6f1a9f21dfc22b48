WITH {{cleaned_tables}}
SELECT customer_id, name, country, line_no, count(*) OVER (PARTITION BY customer_id) AS records
FROM parsed_customers
WHERE customer_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id)
