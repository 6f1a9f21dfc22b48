WITH {{cleaned_tables}}
SELECT order_id, total_paid_usd::DOUBLE AS total_paid_usd FROM paid
