WITH {{cleaned_tables}},
daily AS (
    SELECT country, order_date AS date, round_even(sum(total_paid_usd), 2) AS revenue
    FROM enriched
    GROUP BY ALL
)
SELECT d.country, d.date, d.revenue::DOUBLE AS total_revenue_usd,
       (d.revenue - sum(if(w.date = d.date - 1, w.revenue, 0)))::DOUBLE AS dod_change_usd,
       round_even((sum(w.revenue) / 7)::DECIMAL(30, 9), 2)::DOUBLE AS ma_7d_usd
FROM daily d
JOIN daily w ON w.country = d.country AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY d.country, d.date, d.revenue
