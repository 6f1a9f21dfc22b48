-- The latest quoted rates, and the standard date forms followed by one with dots.
rates AS (
    SELECT upper(trim(q.currency, blanks)) AS currency,
           first(usd_per_unit ORDER BY quote_date DESC, quote_id DESC) AS rate
    FROM rate_quotes q, white_space
    WHERE usd_per_unit > 0 AND upper(trim(q.currency, blanks)) NOT IN ('', 'USD')
    GROUP BY 1
    UNION ALL
    SELECT 'USD', 1.0
),
date_forms(precedence, form, shape) AS (
    {{standard_date_forms}}, (6, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}')
)
