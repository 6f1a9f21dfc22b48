WITH {{cleaned_tables}}
SELECT p.line_no, raw.customer_id AS customer_id, raw.name AS name, raw.country AS country,
       CASE WHEN p.customer_id IS NULL THEN 'missing_id'
            WHEN p.country IS NULL THEN 'missing_country'
            ELSE 'superseded' END AS reason,
       kept.line_no AS kept_line_no
FROM parsed_customers p
LEFT JOIN customers kept ON kept.customer_id = p.customer_id
WHERE kept.line_no IS DISTINCT FROM p.line_no
