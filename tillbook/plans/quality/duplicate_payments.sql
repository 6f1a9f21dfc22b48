WITH {{cleaned_tables}}
SELECT payment_id, order_id, count(*) OVER same_id AS copies,
       (sum(paid_amount_usd) OVER same_id - paid_amount_usd)::DOUBLE AS excess_usd
FROM counted_payments
WHERE payment_id IS NOT NULL
WINDOW same_id AS (PARTITION BY payment_id)
QUALIFY copies > 1
    AND row_number() OVER (same_id ORDER BY received_at, order_id, paid_amount_usd) = 1
