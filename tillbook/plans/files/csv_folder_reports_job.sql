WITH {{csv_records}},
raw_customers AS (
    SELECT row_number() OVER (ORDER BY file_path, loaded.line_no) AS line_no, customer_id, name,
           country, NULL AS received_at
    FROM loaded
    WHERE feed = 'customers/'
),
raw_orders AS (SELECT *, NULL AS received_at FROM loaded WHERE feed = 'orders/'),
raw_payments AS (SELECT *, NULL AS received_at FROM loaded WHERE feed = 'payments/')
SELECT * FROM ({{daily_revenue_by_country}})
