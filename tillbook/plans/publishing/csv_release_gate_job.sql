WITH runs(run, allowed_loss) AS (VALUES (1, 0.1), (2, 0)),
audit AS (
    WITH {{csv_records}}
    SELECT feed, count(line_no) AS record_count, count(*) FILTER (lost) AS lost_count,
           min({file: file_path, line: line_no}) FILTER (lost) AS first_lost,
           feed IN (SELECT feed FROM csv_files WHERE len(missing) = 0 AND feed NOTNULL) AS has_file
    FROM required
    LEFT JOIN (SELECT *, malformed OR len(missing) > 0 AS lost FROM csv_records) USING (feed)
    GROUP BY feed
),
verdicts AS (
    SELECT *, has_file AND lost_count <= allowed_loss * record_count AS passed,
           bool_and(passed) OVER (PARTITION BY run) AS released
    FROM runs, audit
),
published AS (
    SELECT coalesce(sum(total_revenue_usd::DECIMAL(28, 2)), 0)::DOUBLE AS revenue
    FROM ({{csv_folder_reports_job}})
)
SELECT run, rtrim(feed, '/') AS feed, record_count, lost_count, first_lost.file AS first_lost_file,
       first_lost.line AS first_lost_line, passed, released,
       CASE WHEN bool_or(released) OVER (ORDER BY run) THEN revenue END AS live_revenue_usd
FROM verdicts, published
