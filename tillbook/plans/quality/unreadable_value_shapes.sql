WITH {{cleaned_tables}},
unreadable(field, raw_text) AS (
    SELECT 'raw_orders.order_date', raw.order_date FROM parsed_orders WHERE order_date IS NULL
    UNION ALL
    SELECT 'raw_orders.amount', raw.amount FROM parsed_orders WHERE amount IS NULL
    UNION ALL
    SELECT 'raw_payments.paid_amount', raw.paid_amount FROM parsed_payments
    WHERE paid_amount IS NULL
)
SELECT field,
       regexp_replace(regexp_replace(text, '\d+', '9', 'g'), '\pL+( +\pL+)*', 'a', 'g') AS shape,
       count(*) AS row_count, min(text) AS example
FROM (SELECT field, trim(raw_text, blanks) AS text FROM unreadable, white_space)
WHERE text <> ''
GROUP BY ALL
