WITH {{cleaned_tables}},
totals AS (SELECT sum(total_paid_usd) AS usd FROM enriched GROUP BY customer_id)
SELECT segment, count(usd) AS customer_count
FROM segments
LEFT JOIN totals ON usd > above AND (usd <= up_to OR up_to IS NULL)
GROUP BY segment, above
ORDER BY above
