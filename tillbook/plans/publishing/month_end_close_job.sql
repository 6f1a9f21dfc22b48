WITH {{cleaned_tables}},
ledger AS (
    SELECT customer_id, order_date AS day, amount_usd AS billed, 0 AS received FROM latest_orders
    UNION ALL
    SELECT customer_id, p.received_at::DATE, 0, paid_amount_usd
    FROM counted_payments p
    JOIN latest_orders USING (order_id)
),
months AS (
    SELECT customer_id, date_trunc('month', day)::DATE AS month, sum(billed) AS billed,
           sum(received) AS received
    FROM ledger
    GROUP BY ALL
),
balances AS (
    SELECT *, sum(billed - received) OVER (PARTITION BY customer_id ORDER BY month) AS closing
    FROM months
)
SELECT customer_id, month, (closing - billed + received)::DOUBLE AS opening_usd,
       billed::DOUBLE AS billed_usd, received::DOUBLE AS paid_usd, closing::DOUBLE AS closing_usd
FROM balances
