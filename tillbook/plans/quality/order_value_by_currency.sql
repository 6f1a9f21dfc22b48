WITH {{cleaned_tables}}
SELECT currency, rate IS NOT NULL AS rated, count(*) AS order_count,
       sum(amount)::DOUBLE AS total_amount, (sum(amount) * coalesce(rate, 0))::DOUBLE AS amount_usd
FROM parsed_orders
LEFT JOIN rates USING (currency)
WHERE amount IS NOT NULL AND currency IS NOT NULL
GROUP BY currency, rate
