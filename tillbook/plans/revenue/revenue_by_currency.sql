WITH {{cleaned_tables}},
totals AS (
    SELECT currency, count(order_id) AS total_orders,
           round_even(sum(total_paid_usd), 2) AS revenue, round_even(sum(amount), 2) AS ordered
    FROM enriched
    GROUP BY currency
)
SELECT currency, total_orders, revenue::DOUBLE AS total_revenue_usd,
       ordered::DOUBLE AS total_amount_original,
       if(overall > 0, round_even((100 * revenue / overall)::DECIMAL(30, 9), 2), 0)::DOUBLE
           AS pct_of_total_revenue
FROM totals, (SELECT sum(revenue) AS overall FROM totals)
