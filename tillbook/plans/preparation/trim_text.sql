WITH {{cleaned_tables}}
SELECT line_no, customer_id, name, nullif(trim(raw.country, blanks), '') AS country
FROM parsed_customers, white_space
