WITH {{cleaned_tables}}
SELECT order_id,
       if(order_id IN (SELECT order_id FROM parsed_orders), 'rejected_order', 'unknown_order')
           AS cause,
       payment_count, total_paid_usd::DOUBLE AS total_paid_usd
FROM paid
ANTI JOIN valid_orders USING (order_id)
