WITH {{cleaned_tables}}
SELECT order_date AS date, country, count(order_id) AS total_orders,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS total_revenue_usd
FROM enriched
GROUP BY order_date, country
