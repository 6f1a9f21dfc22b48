WITH {{cleaned_tables}},
daily AS (
    SELECT order_date, round_even(sum(total_paid_usd), 2) AS revenue FROM enriched GROUP BY ALL
)
SELECT order_date, revenue::DOUBLE AS total_revenue_usd,
       (revenue - previous)::DOUBLE AS dod_change_usd,
       round_even((100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(30, 9), 2)::DOUBLE
           AS dod_change_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY order_date) AS previous FROM daily)
ORDER BY order_date
