WITH {{cleaned_tables}},
ranked AS (
    SELECT customer_id, usd, row_number() OVER by_revenue AS place,
           sum(usd) OVER by_revenue AS running, sum(usd) OVER () AS overall
    FROM (SELECT customer_id, sum(total_paid_usd) AS usd FROM enriched GROUP BY customer_id)
    WHERE usd > 0
    WINDOW by_revenue AS (ORDER BY usd DESC, customer_id)
)
SELECT customer_id, usd::DOUBLE AS revenue_usd, place, running / overall AS cumulative_share,
       CASE WHEN running - usd < 0.8 * overall THEN 'A'
            WHEN running - usd < 0.95 * overall THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
