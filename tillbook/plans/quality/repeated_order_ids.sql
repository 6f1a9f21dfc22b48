WITH {{cleaned_tables}}
SELECT order_id,
       CASE WHEN count(DISTINCT customer_id) > 1 THEN 'collision'
            WHEN count(DISTINCT (order_date, amount, currency)) > 1 THEN 'amended'
            WHEN count(DISTINCT received_at) > 1 THEN 'resent'
            ELSE 'copied' END AS kind,
       count(*) AS row_count,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM valid_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING row_count > 1
