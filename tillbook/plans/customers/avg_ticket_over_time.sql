WITH {{cleaned_tables}}
SELECT customer_id, order_date,
       round_even(avg(total_paid_usd)::DECIMAL(30, 9), 2)::DOUBLE AS avg_ticket_usd
FROM enriched
GROUP BY customer_id, order_date
