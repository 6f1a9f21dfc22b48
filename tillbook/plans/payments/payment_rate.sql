WITH {{cleaned_tables}}
SELECT count(*) AS total_orders, count(*) FILTER (is_paid) AS paid_orders,
       round_even((100 * paid_orders / greatest(total_orders, 1))::DECIMAL(30, 9), 2)::DOUBLE
           AS payment_rate_pct
FROM enriched
