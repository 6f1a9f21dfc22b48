WITH {{cleaned_tables}}
SELECT 'orders' AS feed, raw.order_id AS record_id, raw.amount AS raw_amount,
       amount::DOUBLE AS amount
FROM parsed_orders
UNION ALL
SELECT 'payments', raw.payment_id, raw.paid_amount, paid_amount::DOUBLE
FROM parsed_payments
