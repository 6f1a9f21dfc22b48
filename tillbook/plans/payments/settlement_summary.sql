WITH {{cleaned_tables}}
SELECT month, country,
       CASE WHEN NOT is_paid THEN 'unpaid'
            WHEN gap_usd > 0 THEN 'underpaid'
            WHEN gap_usd = 0 THEN 'settled'
            ELSE 'overpaid' END AS state,
       count(*) AS order_count, round_even(sum(amount_usd), 2)::DOUBLE AS due_usd,
       round_even(sum(total_paid_usd), 2)::DOUBLE AS paid_usd
FROM enriched
GROUP BY ALL
