WITH {{cleaned_tables}}
SELECT month, count(*) AS row_count, sum(total_paid_usd) AS revenue,
       list_sort(list(
           [order_id, customer_id, order_date::TEXT, amount::TEXT, currency, country,
            total_paid_usd::TEXT]
       )) AS content
FROM enriched
GROUP BY month
