WITH {{csv_records}}
SELECT file_path, line_no, order_id, customer_id, order_date, amount, currency, channel
FROM loaded
WHERE feed = 'orders/'
