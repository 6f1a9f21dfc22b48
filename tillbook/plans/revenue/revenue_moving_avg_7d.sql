WITH {{cleaned_tables}},
daily AS (
    SELECT order_date, round_even(sum(total_paid_usd), 2) AS revenue FROM enriched GROUP BY ALL
)
SELECT order_date, revenue::DOUBLE AS total_revenue_usd,
       round_even((avg(revenue) OVER last_seven)::DECIMAL(30, 9), 2)::DOUBLE AS ma_7d_usd
FROM daily
WINDOW last_seven AS (ORDER BY order_date ROWS 6 PRECEDING)
ORDER BY order_date
