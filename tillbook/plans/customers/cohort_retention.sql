WITH {{cleaned_tables}},
members AS (SELECT customer_id, min(month) AS cohort_month FROM enriched GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       round_even((100 * active_customers / cohort_size)::DECIMAL(30, 9), 2)::DOUBLE
           AS retention_pct,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS revenue_usd
FROM enriched
JOIN members USING (customer_id)
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
