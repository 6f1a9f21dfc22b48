WITH {{cleaned_tables}},
readings AS (
    SELECT order_id, trim(raw.order_date, blanks) AS date_text, order_date AS day_first,
           try(make_date(year(order_date), day(order_date), month(order_date))) AS month_first,
           received_at::DATE AS received_date
    FROM parsed_orders, white_space
    WHERE date_form = 'd/M/yyyy'
)
SELECT *, abs(month_first - received_date) < abs(day_first - received_date) AS suspect
FROM readings
WHERE month_first <> day_first
