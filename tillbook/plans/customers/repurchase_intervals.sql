WITH {{cleaned_tables}},
intervals AS (
    SELECT country, customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS days
    FROM (SELECT DISTINCT country, customer_id, order_date FROM valid_orders)
    QUALIFY days IS NOT NULL
)
SELECT country, count(DISTINCT customer_id) AS repeat_customers, count(*) AS interval_count,
       round_even(avg(days)::DECIMAL(30, 9), 2)::DOUBLE AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2]::INTEGER AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10]::INTEGER AS p90_days
FROM intervals
GROUP BY country
