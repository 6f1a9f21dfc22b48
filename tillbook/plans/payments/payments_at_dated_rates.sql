WITH {{cleaned_tables}},
quotes AS (
    SELECT upper(trim(currency, blanks)) AS code, quote_date,
           arg_max(usd_per_unit, quote_id) AS quote
    FROM rate_quotes, white_space
    WHERE usd_per_unit > 0
    GROUP BY ALL
),
valued AS (
    SELECT p.*, if(currency = 'USD', 1, quote) AS market_rate
    FROM parsed_payments p
    ASOF LEFT JOIN quotes ON code = currency AND received_at::DATE >= quote_date
    WHERE status = 'PAID' AND paid_amount IS NOT NULL AND currency IS NOT NULL
)
SELECT date_trunc('month', received_at)::DATE AS month, currency, count(*) AS payment_count,
       count(*) - count(market_rate) AS unquoted_count,
       round_even(sum(paid_amount * market_rate), 2)::DOUBLE AS market_usd,
       round_even(sum(paid_amount_usd), 2)::DOUBLE AS fixed_usd
FROM valued
GROUP BY ALL
