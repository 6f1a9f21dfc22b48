SELECT * FROM ({{order_payment_gap}})
ORDER BY gap_usd DESC, order_id NULLS LAST, customer_id, amount_usd
LIMIT 10
