WITH cutoff(moment) AS (VALUES (TIMESTAMP '2025-12-01')),
earlier(date, country, old_orders, old_revenue_usd) AS (
    WITH {{feeds_at_cutoff}} SELECT * FROM ({{daily_revenue_by_country}})
),
later(date, country, new_orders, new_revenue_usd) AS ({{daily_revenue_by_country}})
SELECT date, country,
       CASE WHEN old_orders IS NULL THEN 'insert'
            WHEN new_orders IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_orders, old_revenue_usd, new_orders, new_revenue_usd
FROM earlier
FULL JOIN later USING (date, country)
WHERE old_orders IS DISTINCT FROM new_orders OR old_revenue_usd IS DISTINCT FROM new_revenue_usd
