WITH {{cleaned_tables}},
outcomes(feed, received_at, reason) AS (
    SELECT 'customers', received_at, reason
    FROM raw_customers
    LEFT JOIN ({{rejected_customers}}) USING (line_no)
    UNION ALL SELECT 'orders', received_at, reason FROM parsed_orders
    UNION ALL SELECT 'payments', received_at, reason FROM parsed_payments
),
counts AS (
    SELECT feed, received_at::DATE AS received_date, coalesce(reason, 'kept') AS outcome,
           count(*) AS row_count
    FROM outcomes
    GROUP BY ALL
)
SELECT *, round_even((100 * row_count / sum(row_count) OVER same_day)::DECIMAL(30, 9), 2)::DOUBLE
              AS share_pct
FROM counts
WINDOW same_day AS (PARTITION BY feed, received_date)
