WITH {{cleaned_tables}}
SELECT order_date, coalesce(p.status, '') AS status, count(*) AS count
FROM parsed_payments p
JOIN valid_orders USING (order_id)
WHERE p.raw.status IS NOT NULL
GROUP BY ALL
