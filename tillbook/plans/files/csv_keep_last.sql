WITH {{white_space}},
{{csv_records}},
cleaned AS (
    SELECT trim(customer_id, blanks) AS customer_id, nullif(trim(name, blanks), '') AS name,
           upper(trim(country, blanks)) AS country, file_path, line_no
    FROM loaded, white_space
    WHERE feed = 'customers/'
)
SELECT * FROM cleaned
WHERE customer_id <> '' AND country <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_path DESC, line_no DESC) = 1
