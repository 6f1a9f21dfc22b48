WITH {{cleaned_tables}}
SELECT order_id, total_paid_usd::DOUBLE AS total_paid_usd, payment_count, last_paid_at FROM paid
