WITH {{cleaned_tables}},
failures AS (
    SELECT order_id, count(*) AS failed FROM parsed_payments WHERE status = 'FAILED' GROUP BY 1
),
repeat_buyers AS (
    SELECT customer_id FROM enriched GROUP BY 1 HAVING count(DISTINCT order_id) > 1
)
SELECT coalesce(country, 'all') AS country, count(*) AS total_orders,
       count(*) FILTER (is_paid) AS paid_orders,
       round_even((100 * paid_orders / greatest(total_orders, 1))::DECIMAL(30, 9), 2)::DOUBLE
           AS payment_rate_pct,
       count(DISTINCT e.customer_id) AS total_customers, count(DISTINCT r.customer_id) AS recurring,
       round_even((100 * recurring / greatest(total_customers, 1))::DECIMAL(30, 9), 2)::DOUBLE
           AS repurchase_rate_pct,
       coalesce(sum(failed), 0)::BIGINT AS failed_attempts,
       round_even(coalesce(sum(total_paid_usd), 0), 2)::DOUBLE AS total_revenue_usd
FROM enriched e
LEFT JOIN failures USING (order_id)
LEFT JOIN repeat_buyers r ON r.customer_id = e.customer_id
GROUP BY ROLLUP (e.country)
