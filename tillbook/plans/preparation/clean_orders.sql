WITH {{cleaned_tables}}
SELECT order_id, customer_id, order_date, amount::DOUBLE AS amount, currency FROM valid_orders
