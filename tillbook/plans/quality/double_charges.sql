WITH {{cleaned_tables}},
charged AS (
    SELECT order_id, customer_id, amount, o.currency, round_even(amount_usd, 2) AS due_usd,
           count(DISTINCT payment_id) AS charges
    FROM latest_orders o
    JOIN counted_payments USING (order_id)
    WHERE round_even(paid_amount_usd, 2) = round_even(amount_usd, 2) AND paid_amount_usd > 0
    GROUP BY ALL
    HAVING charges > 1
),
refunds AS (
    SELECT * FROM parsed_payments
    WHERE status = 'REFUNDED' AND paid_amount_usd IS NOT NULL
    QUALIFY payment_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY received_at, order_id NULLS FIRST, paid_amount_usd
    )
),
refunded AS (
    SELECT charged.*, round_even(coalesce(sum(paid_amount_usd), 0), 2) AS usd
    FROM charged LEFT JOIN refunds USING (order_id)
    GROUP BY ALL
)
SELECT order_id, customer_id, amount::DOUBLE AS amount, currency, charges,
       usd::DOUBLE AS refunded_usd,
       greatest(due_usd * (charges - 1) - usd, 0)::DOUBLE AS owed_back_usd
FROM refunded
