WITH {{cleaned_tables}},
due AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
           round_even(sum(amount_usd), 2) AS due_usd
    FROM latest_orders
    GROUP BY ALL
),
arrivals AS (
    SELECT date_trunc('month', order_date)::DATE AS month, paid_amount_usd,
           p.received_at::DATE - order_date AS waited
    FROM latest_orders JOIN original_payments p USING (order_id)
    WHERE p.received_at::DATE <= DATE '2025-12-31'
),
collected AS (
    SELECT due.*, round_even(coalesce(sum(paid_amount_usd), 0), 2) AS paid_usd
    FROM (SELECT *, unnest([0, 7, 30, 90, NULL]) AS days FROM due) AS due
    LEFT JOIN arrivals ON arrivals.month = due.month AND waited <= coalesce(days, waited)
    GROUP BY ALL
),
shares AS (
    SELECT *, round_even((100 * paid_usd / nullif(due_usd, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pct
    FROM collected
    WHERE days IS NULL OR last_day(month) + days <= DATE '2025-12-31'
)
SELECT month, order_count, due_usd::DOUBLE AS due_usd,
       max(pct) FILTER (days = 0) AS paid_0d_pct,
       max(pct) FILTER (days = 7) AS paid_7d_pct,
       max(pct) FILTER (days = 30) AS paid_30d_pct,
       max(pct) FILTER (days = 90) AS paid_90d_pct,
       max(pct) FILTER (days IS NULL) AS paid_so_far_pct
FROM shares
GROUP BY ALL
