WITH {{cleaned_tables}},
moments AS (
    SELECT order_id, received_at, count(*) AS attempts,
           received_at > lag(received_at) OVER (PARTITION BY order_id ORDER BY received_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM parsed_payments
    WHERE status = 'FAILED' AND order_id IS NOT NULL
    GROUP BY order_id, received_at
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY received_at) AS run
    FROM moments
)
SELECT order_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       sum(attempts)::BIGINT AS failures
FROM numbered
GROUP BY order_id, run
HAVING failures >= 3
