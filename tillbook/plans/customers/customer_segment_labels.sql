WITH {{cleaned_tables}},
activity AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT order_id) > 1 AS recurring, sum(total_paid_usd) AS usd
    FROM enriched
    GROUP BY customer_id
)
SELECT customer_id, name, country, first_order_date, last_order_date, recurring,
       usd::DOUBLE AS total_revenue_usd, segment
FROM activity
JOIN customers USING (customer_id)
LEFT JOIN segments ON usd > above AND (usd <= up_to OR up_to IS NULL)
