WITH {{cleaned_tables}},
profiles AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS order_count,
           sum(total_paid_usd) AS usd, count(*) OVER () AS n
    FROM enriched
    GROUP BY customer_id
)
SELECT customer_id, last_order_date, order_count, usd::DOUBLE AS revenue_usd,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY usd) - 1) // n)::INTEGER AS spend_score
FROM profiles
