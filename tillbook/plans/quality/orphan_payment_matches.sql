WITH {{cleaned_tables}},
orphans AS (
    SELECT * FROM parsed_payments p
    WHERE status = 'PAID' AND paid_amount_usd IS NOT NULL AND payment_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM parsed_orders o WHERE o.order_id = p.order_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY received_at, currency, paid_amount
    )
),
fits AS (
    SELECT payment_id, o.order_id, customer_id,
           abs(epoch_us(o.received_at) - epoch_us(p.received_at)) AS gap,
           row_number() OVER (PARTITION BY payment_id ORDER BY gap, o.order_id) = 1
               AND row_number() OVER (PARTITION BY o.order_id ORDER BY gap, payment_id) = 1
               AS mutual
    FROM orphans p
    JOIN latest_orders o ON o.currency = p.currency AND o.amount = p.paid_amount
    WHERE gap <= 72 * 3600e6 AND o.order_id NOT IN (SELECT order_id FROM paid)
)
SELECT payment_id, paid_amount_usd::DOUBLE AS paid_usd, count(gap) AS candidates,
       min(fits.order_id) FILTER (mutual) AS order_id,
       min(customer_id) FILTER (mutual) AS customer_id
FROM orphans
LEFT JOIN fits USING (payment_id)
GROUP BY payment_id, paid_amount_usd
