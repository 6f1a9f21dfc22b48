WITH {{cleaned_tables}},
counts AS (
    SELECT count(*) AS total_customers, count(*) FILTER (order_count > 1) AS recurring
    FROM (SELECT count(DISTINCT order_id) AS order_count FROM valid_orders GROUP BY customer_id)
)
SELECT total_customers, total_customers - recurring AS one_time, recurring,
       round_even((100 * recurring / greatest(total_customers, 1))::DECIMAL(30, 9), 2)::DOUBLE
           AS repurchase_rate_pct
FROM counts
