WITH RECURSIVE {{cleaned_tables}},
passes AS (
    SELECT order_id, customer_id, country, amount_usd::DOUBLE AS amount_usd, ln(amount_usd) AS x,
           0 AS pass, false AS removed
    FROM valid_orders
    WHERE amount > 0
    UNION ALL
    SELECT * FROM (
        SELECT order_id, customer_id, country, amount_usd, x, pass + 1,
               abs(x - avg(x) OVER still_in) > 3 * stddev_pop(x) OVER still_in + 1e-9 AS is_out
        FROM passes
        WHERE NOT removed
        WINDOW still_in AS (PARTITION BY country)
    )
    QUALIFY bool_or(is_out) OVER (PARTITION BY country)
)
SELECT order_id, customer_id, country, amount_usd, pass AS removed_in_round
FROM passes
WHERE removed
