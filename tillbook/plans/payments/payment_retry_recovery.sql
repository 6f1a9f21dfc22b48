WITH {{cleaned_tables}},
with_failure AS (
    SELECT order_id, status, received_at,
           min(received_at) FILTER (status = 'FAILED') OVER (PARTITION BY order_id)
               AS first_failed_at
    FROM parsed_payments
    WHERE order_id IS NOT NULL
),
with_recovery AS (
    SELECT *, min(received_at) FILTER (status = 'PAID') OVER (PARTITION BY order_id) AS recovered_at
    FROM with_failure
    WHERE received_at >= first_failed_at
)
SELECT order_id, first_failed_at, recovered_at, count(*) AS failed_attempts,
       date_diff('second', first_failed_at, recovered_at) AS seconds_to_recover
FROM with_recovery
WHERE status = 'FAILED' AND (received_at <= recovered_at OR recovered_at IS NULL)
GROUP BY order_id, first_failed_at, recovered_at
