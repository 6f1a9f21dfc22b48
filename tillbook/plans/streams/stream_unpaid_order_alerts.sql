WITH {{cleaned_tables}}
SELECT order_id, customer_id, received_at, amount_usd::DOUBLE AS amount_usd
FROM parsed_orders o
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND amount_usd IS NOT NULL
  AND NOT EXISTS (
      SELECT * FROM counted_payments p
      WHERE p.order_id = o.order_id AND p.received_at <= o.received_at + INTERVAL 72 HOUR
  )
