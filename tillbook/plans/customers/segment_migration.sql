WITH {{cleaned_tables}},
states AS (
    SELECT customer_id, order_year, coalesce(segment, 'negative') AS state
    FROM (
        SELECT customer_id, year(order_date)::INTEGER AS order_year, sum(total_paid_usd) AS usd
        FROM enriched
        GROUP BY ALL
    )
    LEFT JOIN segments ON usd > above AND (usd <= up_to OR up_to IS NULL)
),
moves AS (
    SELECT coalesce(b.order_year, a.order_year + 1) AS order_year,
           coalesce(a.state, 'inactive') AS from_segment,
           coalesce(b.state, 'inactive') AS to_segment
    FROM states a
    FULL JOIN states b ON b.customer_id = a.customer_id AND b.order_year = a.order_year + 1
)
SELECT order_year, from_segment, to_segment, count(*) AS customer_count
FROM moves
WHERE order_year IN (SELECT order_year FROM states INTERSECT SELECT order_year + 1 FROM states)
GROUP BY ALL
