WITH {{cleaned_tables}}
SELECT coalesce(strftime(e.month, '%Y-%m'), 'all') AS month, coalesce(e.country, 'all') AS country,
       coalesce(e.currency, 'all') AS currency, count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS customer_count,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS total_revenue_usd
FROM enriched e
GROUP BY CUBE (e.month, e.country, e.currency)
HAVING count(*) > 0
