WITH {{cleaned_tables}}
SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(6 * back) AS window_start,
       count(*) AS attempts, count(*) FILTER (status = 'PAID') AS paid,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'REFUNDED') AS refunded,
       coalesce(sum(paid_amount_usd) FILTER (status = 'PAID'), 0)::DOUBLE AS paid_usd
FROM parsed_payments, range(4) AS steps(back)
GROUP BY window_start
