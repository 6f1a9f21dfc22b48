WITH {{cleaned_tables}},
moves AS (
    SELECT * FROM usable_customers
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY line_no)
)
SELECT customer_id, row_number() OVER history AS version, country, line_no AS from_line_no,
       lead(line_no) OVER history AS to_line_no, received_at,
       lead(line_no) OVER history IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY line_no)
