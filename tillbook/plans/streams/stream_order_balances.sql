WITH {{cleaned_tables}}
SELECT order_id, amount_usd::DOUBLE AS due_usd, coalesce(total_paid_usd, 0)::DOUBLE AS paid_usd,
       round_even(amount_usd - coalesce(total_paid_usd, 0), 2)::DOUBLE AS balance_usd
FROM latest_orders
FULL JOIN paid USING (order_id)
