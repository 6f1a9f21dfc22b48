WITH RECURSIVE {{cleaned_tables}},
days AS MATERIALIZED (
    SELECT customer_id, order_date, sum(gap_usd) AS gap,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS nth
    FROM enriched
    GROUP BY customer_id, order_date
),
ledger AS (
    SELECT *, greatest(-gap, 0) AS credit, greatest(gap, 0) AS uncovered FROM days WHERE nth = 1
    UNION ALL
    SELECT d.*, greatest(credit - d.gap, 0), greatest(d.gap - credit, 0)
    FROM ledger l
    JOIN days d ON d.customer_id = l.customer_id AND d.nth = l.nth + 1
)
SELECT customer_id, order_date, gap::DOUBLE AS day_gap_usd, credit::DOUBLE AS credit_usd,
       uncovered::DOUBLE AS uncovered_usd
FROM ledger
