WITH {{cleaned_tables}},
cells(field, raw) AS (
    SELECT 'raw_customers.country', country FROM raw_customers
    UNION ALL SELECT 'raw_orders.currency', currency FROM raw_orders
    UNION ALL SELECT 'raw_payments.currency', currency FROM raw_payments
    UNION ALL SELECT 'raw_payments.status', status FROM raw_payments
)
SELECT field, code, count(*) AS row_count, count(DISTINCT raw) AS spellings,
       count(*) FILTER (raw <> code) AS changed_rows
FROM (SELECT field, raw, upper(trim(raw, blanks)) AS code FROM cells, white_space)
WHERE code <> ''
GROUP BY field, code
