WITH totals(report, saved, row_count, total) AS (
    SELECT 'daily_revenue_by_country', true, count(*), sum(total_revenue_usd::DECIMAL(28, 2))
    FROM ({{daily_revenue_by_country}})
    UNION ALL
    SELECT 'customer_metrics', true, count(*), sum(avg_order_revenue_usd::DECIMAL(28, 2))
    FROM ({{customer_metrics}})
    UNION ALL
    SELECT 'country_metrics', true, count(*), sum(total_revenue_usd::DECIMAL(28, 2))
    FROM ({{country_metrics}})
    UNION ALL
    SELECT 'order_payment_gap', true, count(*), sum(gap_usd::DECIMAL(28, 2))
    FROM ({{order_payment_gap}})
    UNION ALL
    SELECT 'payment_status_breakdown', true, count(*), sum(count::DECIMAL(28, 2))
    FROM ({{payment_status_breakdown}})
    UNION ALL
    SELECT 'avg_ticket_over_time', true, count(*), sum(avg_ticket_usd::DECIMAL(28, 2))
    FROM ({{avg_ticket_over_time}})
    UNION ALL
    SELECT 'customer_spend_segments', true, count(*), sum(customer_count::DECIMAL(28, 2))
    FROM ({{customer_spend_segments}})
    UNION ALL
    SELECT 'revenue_by_weekday', true, count(*), sum(total_revenue_usd::DECIMAL(28, 2))
    FROM ({{revenue_by_weekday}})
    UNION ALL
    SELECT 'daily_revenue_dod', true, count(*), sum(total_revenue_usd::DECIMAL(28, 2))
    FROM ({{daily_revenue_dod}})
    UNION ALL
    SELECT 'revenue_moving_avg_7d', true, count(*), sum(ma_7d_usd::DECIMAL(28, 2))
    FROM ({{revenue_moving_avg_7d}})
    UNION ALL
    SELECT 'revenue_by_currency', true, count(*), sum(total_revenue_usd::DECIMAL(28, 2))
    FROM ({{revenue_by_currency}})
    UNION ALL
    SELECT 'payment_rate', false, count(*), sum(payment_rate_pct::DECIMAL(28, 2))
    FROM ({{payment_rate}})
    UNION ALL
    SELECT 'repurchase_rate', false, count(*), sum(repurchase_rate_pct::DECIMAL(28, 2))
    FROM ({{repurchase_rate}})
    UNION ALL
    SELECT 'top_underpaid_orders', false, count(*), sum(gap_usd::DECIMAL(28, 2))
    FROM ({{top_underpaid_orders}})
)
SELECT report, saved, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM totals
