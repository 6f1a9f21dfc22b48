WITH daily AS (
    SELECT order_date, sum(count)::BIGINT AS attempts,
           sum(if(status = 'FAILED', count, 0))::BIGINT AS failed
    FROM ({{payment_status_breakdown}})
    GROUP BY order_date
),
compared AS (
    SELECT d.order_date, d.attempts, d.failed, sum(b.failed) / sum(b.attempts) AS p
    FROM daily d
    LEFT JOIN daily b ON b.order_date BETWEEN d.order_date - 28 AND d.order_date - 1
    GROUP BY ALL
)
SELECT order_date, attempts, failed, p AS baseline_rate,
       if(p > 0 AND p < 1, (failed - attempts * p) / sqrt(attempts * p * (1 - p)), NULL) AS z_score,
       coalesce(round(z_score, 6) > 3, false) AS spike
FROM compared
