WITH {{cleaned_tables}}
SELECT order_date AS date, country, count(*) AS payment_count,
       round_even(sum(paid_amount_usd), 2)::DOUBLE AS total_revenue_usd
FROM counted_payments
JOIN valid_orders USING (order_id)
GROUP BY order_date, country
