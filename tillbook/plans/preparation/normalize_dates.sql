WITH {{cleaned_tables}}
SELECT raw.order_id AS order_id, raw.order_date AS raw_date, order_date, date_form
FROM parsed_orders
