WITH {{cleaned_tables}}
SELECT order_id, customer_id, amount_usd::DOUBLE AS amount_usd,
       total_paid_usd::DOUBLE AS total_paid_usd, gap_usd::DOUBLE AS gap_usd
FROM enriched
