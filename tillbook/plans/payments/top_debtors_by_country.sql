WITH {{cleaned_tables}},
balances AS (
    SELECT customer_id, sum(gap_usd) AS balance, count(*) FILTER (gap_usd > 0) AS open_orders
    FROM enriched
    GROUP BY customer_id
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY balance DESC, customer_id))::INTEGER
           AS place,
       customer_id, name, balance::DOUBLE AS balance_usd, open_orders
FROM balances
JOIN customers USING (customer_id)
WHERE balance > 0
QUALIFY place <= 10
