WITH {{cleaned_tables}}
SELECT o.currency AS order_currency, p.currency AS payment_currency, count(*) AS payment_count,
       round_even(sum(paid_amount), 2)::DOUBLE AS paid_original,
       round_even(sum(paid_amount_usd), 2)::DOUBLE AS paid_usd
FROM counted_payments p
JOIN valid_orders o USING (order_id)
GROUP BY ALL
