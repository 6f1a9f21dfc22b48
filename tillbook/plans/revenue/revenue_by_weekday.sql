WITH {{cleaned_tables}}
SELECT dayname(order_date) AS weekday, count(order_id) AS total_orders,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS total_revenue_usd
FROM enriched
GROUP BY weekday, isodow(order_date)
ORDER BY isodow(order_date)
