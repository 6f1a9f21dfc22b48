WITH {{cleaned_tables}},
deliveries AS (SELECT payment_id, order_id, paid_amount, currency, status FROM parsed_payments)
SELECT * REPLACE (paid_amount::DOUBLE AS paid_amount)
FROM (
    SELECT DISTINCT * FROM deliveries WHERE payment_id IS NOT NULL
    UNION ALL
    SELECT * FROM deliveries WHERE payment_id IS NULL
)
