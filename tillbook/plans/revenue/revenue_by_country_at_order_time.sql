WITH {{cleaned_tables}},
order_days AS (
    SELECT customer_id, order_date,
           coalesce(
               arg_max(country, line_no) FILTER (received_at::DATE <= order_date),
               arg_min(country, line_no)
           ) AS country_then
    FROM (SELECT DISTINCT customer_id, order_date FROM enriched)
    JOIN usable_customers USING (customer_id)
    GROUP BY customer_id, order_date
)
SELECT country_then, country AS country_now, count(*) AS order_count,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS total_revenue_usd
FROM enriched
JOIN order_days USING (customer_id, order_date)
GROUP BY country_then, country
