WITH {{cleaned_tables}},
text_columns(table_name, column_name) AS (
    SELECT 'raw_customers', unnest(['customer_id', 'name', 'country'])
    UNION ALL
    SELECT 'raw_orders', unnest(['order_id', 'customer_id', 'order_date', 'amount', 'currency'])
    UNION ALL
    SELECT 'raw_payments', unnest(['payment_id', 'order_id', 'paid_amount', 'currency', 'status'])
),
records AS (
    SELECT 'raw_customers' AS table_name, * EXCLUDE (line_no, received_at) FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_orders' AS table_name, * EXCLUDE (received_at) FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_payments' AS table_name, * EXCLUDE (received_at) FROM raw_payments
),
cells AS (
    SELECT table_name, column_name, raw, trim(raw, blanks) AS trimmed, true AS present
    FROM white_space,
         records UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(present) AS row_count,
       count(present) - count(raw) AS null_count, count(*) FILTER (trimmed = '') AS blank_count,
       count(*) FILTER (trimmed NOT IN ('', raw)) AS padded_count,
       count(DISTINCT nullif(trimmed, '')) AS distinct_values,
       coalesce(max(length(raw)), 0) AS max_length
FROM text_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
