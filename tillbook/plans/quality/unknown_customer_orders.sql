WITH {{cleaned_tables}}
SELECT customer_id,
       if(customer_id IN (SELECT customer_id FROM parsed_customers), 'no_country', 'no_record')
           AS cause,
       count(*) AS order_count, max(order_date) AS last_order_date,
       sum(amount_usd)::DOUBLE AS amount_usd
FROM parsed_orders
WHERE reason = 'unknown_customer' AND customer_id IS NOT NULL
GROUP BY customer_id
