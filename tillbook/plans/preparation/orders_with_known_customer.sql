WITH {{cleaned_tables}}
SELECT order_id, customer_id, nullif(trim(raw.order_date, blanks), '') AS order_date,
       nullif(trim(raw.amount, blanks), '') AS amount, currency
FROM parsed_orders, white_space
WHERE country IS NOT NULL
