WITH {{cleaned_tables}}
SELECT order_date AS date, country, count(DISTINCT order_id) AS total_orders,
       round_even(coalesce(sum(paid_amount_usd), 0), 2)::DOUBLE AS total_revenue_usd
FROM latest_orders
LEFT JOIN original_payments USING (order_id)
GROUP BY order_date, country
