WITH {{cleaned_tables}}
SELECT customer_id, count(order_id) AS total_orders,
       round_even(avg(total_paid_usd)::DECIMAL(30, 9), 2)::DOUBLE AS avg_order_revenue_usd,
       round_even(max(total_paid_usd), 2)::DOUBLE AS max_order_revenue_usd
FROM enriched
GROUP BY customer_id
