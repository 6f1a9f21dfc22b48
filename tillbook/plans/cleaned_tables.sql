-- Common table expressions from the raw feeds to the order fact table.
{{white_space}},
{{standard_rules}},
segments(segment, above, up_to) AS (
    VALUES ('$0 (no revenue)', -0.01, 0), ('$0.01–50', 0, 50), ('$50.01–200', 50, 200),
           ('$200+', 200, NULL)
),
dates AS (
    SELECT raw, arg_min(day, precedence) AS day, arg_min(form, precedence) AS form
    FROM (
        SELECT raw, precedence, form, regexp_split_to_array(trim(raw, blanks), '[-/.]') AS parts,
               regexp_split_to_array(form, '[-/.]') AS names,
               try(make_date(
                   parts[list_position(names, 'yyyy')]::INTEGER,
                   parts[list_position(names, 'M')]::INTEGER,
                   parts[list_position(names, 'd')]::INTEGER
               )) AS day
        FROM (SELECT DISTINCT order_date AS raw FROM raw_orders), white_space, date_forms
        WHERE regexp_full_match(trim(raw, blanks), shape)
    )
    WHERE day >= DATE '0001-01-01'
    GROUP BY raw
),
numbers AS (
    SELECT raw, try_cast(trim(raw, blanks) AS DECIMAL(18, 4))::DECIMAL(28, 4) AS number
    FROM (SELECT amount AS raw FROM raw_orders UNION SELECT paid_amount FROM raw_payments),
         white_space
    WHERE regexp_full_match(trim(raw, blanks), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
),
parsed_customers AS (
    SELECT line_no, received_at, r AS raw,
           nullif(trim(r.customer_id, blanks), '') AS customer_id,
           nullif(trim(r.name, blanks), '') AS name,
           upper(nullif(trim(r.country, blanks), '')) AS country
    FROM raw_customers r, white_space
),
usable_customers AS (
    SELECT * FROM parsed_customers WHERE customer_id IS NOT NULL AND country IS NOT NULL
),
customers AS (
    SELECT customer_id, name, country, line_no, count(*) OVER (PARTITION BY customer_id) AS versions
    FROM usable_customers
    QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id)
),
parsed_orders AS (
    SELECT o.*, amount * rate AS amount_usd, country,
           CASE WHEN order_date IS NULL THEN 'bad_date'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN rate IS NULL THEN 'bad_currency'
                WHEN country IS NULL THEN 'unknown_customer' END AS reason
    FROM (
        SELECT received_at, r AS raw, day AS order_date, form AS date_form, number AS amount,
               nullif(trim(r.order_id, blanks), '') AS order_id,
               nullif(trim(r.customer_id, blanks), '') AS customer_id,
               upper(nullif(trim(r.currency, blanks), '')) AS currency
        FROM white_space, raw_orders r
        LEFT JOIN dates ON dates.raw = r.order_date
        LEFT JOIN numbers ON numbers.raw = r.amount
    ) o
    LEFT JOIN rates USING (currency)
    LEFT JOIN customers USING (customer_id)
),
valid_orders AS (SELECT * FROM parsed_orders WHERE reason IS NULL),
latest_orders AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
    FROM valid_orders
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY received_at DESC, order_date DESC, amount DESC, currency DESC, customer_id DESC
    )
),
parsed_payments AS (
    SELECT p.*, paid_amount * rate AS paid_amount_usd,
           CASE WHEN status IS DISTINCT FROM 'PAID' THEN 'not_paid'
                WHEN paid_amount IS NULL THEN 'bad_amount'
                WHEN rate IS NULL THEN 'bad_currency'
                WHEN order_id IS NULL THEN 'missing_order_id' END AS reason
    FROM (
        SELECT received_at, r AS raw, number AS paid_amount,
               nullif(trim(r.payment_id, blanks), '') AS payment_id,
               nullif(trim(r.order_id, blanks), '') AS order_id,
               upper(nullif(trim(r.currency, blanks), '')) AS currency,
               upper(nullif(trim(r.status, blanks), '')) AS status
        FROM white_space, raw_payments r
        LEFT JOIN numbers ON numbers.raw = r.paid_amount
    ) p
    LEFT JOIN rates USING (currency)
),
counted_payments AS (SELECT * FROM parsed_payments WHERE reason IS NULL),
original_payments AS (
    SELECT * FROM counted_payments
    QUALIFY payment_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY received_at, order_id, paid_amount_usd
    )
),
paid AS (
    SELECT order_id, sum(paid_amount_usd) AS total_paid_usd, count(*) AS payment_count,
           max(received_at) AS last_paid_at
    FROM counted_payments
    GROUP BY order_id
),
enriched AS (
    SELECT o.order_id, customer_id, order_date, amount, currency, country, amount_usd,
           date_trunc('month', order_date)::DATE AS month,
           coalesce(p.total_paid_usd, 0) AS total_paid_usd,
           p.order_id IS NOT NULL AS is_paid,
           round_even(amount_usd - coalesce(p.total_paid_usd, 0), 2) AS gap_usd
    FROM valid_orders o
    LEFT JOIN paid p ON p.order_id = o.order_id
)
