WITH {{cleaned_tables}},
monthly AS (
    SELECT country, month, round_even(sum(total_paid_usd), 2) AS usd FROM enriched GROUP BY ALL
)
SELECT n.country, n.month, n.usd::DOUBLE AS revenue_usd,
       round_even((100 * (n.usd - m.usd) / nullif(m.usd, 0))::DECIMAL(30, 9), 2)::DOUBLE AS mom_pct,
       round_even((100 * (n.usd - y.usd) / nullif(y.usd, 0))::DECIMAL(30, 9), 2)::DOUBLE AS yoy_pct,
       (sum(n.usd) OVER (PARTITION BY n.country, year(n.month) ORDER BY n.month))::DOUBLE AS ytd_usd
FROM monthly n
LEFT JOIN monthly m ON m.country = n.country AND m.month = n.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.country = n.country AND y.month = n.month - INTERVAL 12 MONTH
