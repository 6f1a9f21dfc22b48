WITH {{cleaned_tables}},
refunds AS (
    SELECT order_id, sum(paid_amount_usd) AS refund
    FROM parsed_payments
    WHERE status = 'REFUNDED'
    GROUP BY order_id
)
SELECT month, country, count(refund) AS refunded_orders,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS gross_usd,
       round_even(sum(coalesce(refund, 0)), 2)::DOUBLE AS refunded_usd,
       round_even(sum(total_paid_usd - coalesce(refund, 0)), 2)::DOUBLE AS net_usd
FROM enriched
LEFT JOIN refunds USING (order_id)
GROUP BY month, country
