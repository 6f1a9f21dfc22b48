WITH {{cleaned_tables}}
SELECT order_id, customer_id, order_date, amount::DOUBLE AS amount, currency, country,
       total_paid_usd::DOUBLE AS total_paid_usd
FROM enriched
