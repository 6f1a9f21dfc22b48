WITH {{csv_records}}
SELECT file_path, len(f.missing) = 0 AS accepted,
       coalesce(array_to_string(f.missing, ','), '') AS missing_columns,
       count(line_no) AS record_count, count(*) FILTER (malformed) AS malformed_count
FROM csv_files f
LEFT JOIN csv_records USING (file_path)
GROUP BY file_path, f.missing
