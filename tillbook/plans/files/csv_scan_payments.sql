WITH {{csv_records}}
SELECT file_path, line_no, payment_id, order_id, paid_amount, currency, status, channel
FROM loaded
WHERE feed = 'payments/'
