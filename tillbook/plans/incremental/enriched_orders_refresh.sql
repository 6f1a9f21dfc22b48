WITH cutoff(moment) AS (VALUES (TIMESTAMP '2025-12-31')),
earlier AS (WITH {{feeds_at_cutoff}} SELECT * FROM ({{monthly_facts}})),
later AS ({{monthly_facts}})
SELECT month, coalesce(earlier.row_count, 0) AS rows_before, later.row_count AS rows_after,
       coalesce(earlier.revenue, 0)::DOUBLE AS revenue_before_usd,
       later.revenue::DOUBLE AS revenue_after_usd,
       earlier.content IS DISTINCT FROM later.content AS changed
FROM later
LEFT JOIN earlier USING (month)
