WITH {{cleaned_tables}}
SELECT country,
       CASE WHEN age > 90 THEN '91+'
            WHEN age > 60 THEN '61-90'
            WHEN age > 30 THEN '31-60'
            WHEN age >= 0 THEN '0-30'
            ELSE 'future' END AS age_band,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(gap_usd)::DOUBLE AS outstanding_usd
FROM (SELECT *, DATE '2025-12-31' - order_date AS age FROM enriched WHERE gap_usd > 0)
GROUP BY ALL
