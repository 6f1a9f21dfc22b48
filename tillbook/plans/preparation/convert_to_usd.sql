WITH {{cleaned_tables}}
SELECT payment_id, order_id, status, currency, paid_amount::DOUBLE AS paid_amount,
       paid_amount_usd::DOUBLE AS paid_amount_usd
FROM parsed_payments
WHERE paid_amount_usd IS NOT NULL
