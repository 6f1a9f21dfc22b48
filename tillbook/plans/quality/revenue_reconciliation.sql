WITH {{cleaned_tables}},
order_rows AS (
    SELECT order_id, count(*) FILTER (reason IS NULL) AS valid FROM parsed_orders GROUP BY order_id
),
monthly AS (
    SELECT date_trunc('month', received_at)::DATE AS month, sum(paid_amount_usd) AS received,
           sum(if(valid IS NULL, paid_amount_usd, 0)) AS no_order,
           sum(if(valid = 0, paid_amount_usd, 0)) AS rejected,
           sum(if(valid > 1, paid_amount_usd * (valid - 1), 0)) AS repeated
    FROM parsed_payments
    LEFT JOIN order_rows USING (order_id)
    WHERE status = 'PAID' AND paid_amount_usd IS NOT NULL
    GROUP BY ALL
)
SELECT month, received::DOUBLE AS received_usd, no_order::DOUBLE AS no_order_usd,
       rejected::DOUBLE AS rejected_order_usd, repeated::DOUBLE AS repeated_order_usd,
       (received - no_order - rejected + repeated)::DOUBLE AS reported_usd
FROM monthly
