WITH {{cleaned_tables}}
SELECT country,
       round_even(avg(total_paid_usd)::DECIMAL(30, 9), 2)::DOUBLE AS avg_order_revenue_usd,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS total_revenue_usd
FROM enriched
GROUP BY country
