SELECT report, standard.row_count AS standard_rows, standard.control_total AS standard_total,
       restated.row_count AS new_rows, restated.control_total AS new_total
FROM ({{revenue_reports_job}}) standard
JOIN ({{revenue_reports_job with market_rules}}) restated USING (report)
