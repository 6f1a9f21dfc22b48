WITH points AS (
    SELECT customer_id, (order_date - DATE '1970-01-01')::HUGEINT AS day,
           round(avg_ticket_usd * 100)::HUGEINT AS cents
    FROM ({{avg_ticket_over_time}})
),
fits AS (
    SELECT customer_id, count(*) AS order_days,
           count(*) * sum(day * cents) - sum(day) * sum(cents) AS rise,
           count(*) * sum(day * day) - sum(day) * sum(day) AS run
    FROM points
    GROUP BY customer_id
    HAVING count(*) > 1
)
SELECT customer_id, order_days, rise / (100 * run) AS slope_usd_per_day,
       CASE sign(rise) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction
FROM fits
