-- Common table expressions from the lines of a CSV folder to its files and records.
required(feed, names) AS (
    VALUES ('customers/', ['customer_id', 'name', 'country']),
           ('orders/', ['order_id', 'customer_id', 'order_date', 'amount', 'currency']),
           ('payments/', ['payment_id', 'order_id', 'paid_amount', 'currency', 'status'])
),
filled_lines AS (
    SELECT file_path, line_no, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM csv_lines
    WHERE line_text <> ''
),
split_lines AS (
    SELECT file_path, line_no, is_header,
           CASE WHEN regexp_full_match(text, '(,("([^"]|"")*"|[^",]*))+') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(text, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM filled_lines
),
csv_files AS (
    SELECT f.file_path, feed, coalesce(h.fields, []) AS header,
           [name FOR name IN coalesce(names, []) IF NOT list_contains(header, name)] AS missing
    FROM (SELECT DISTINCT file_path FROM csv_lines) f
    LEFT JOIN split_lines h ON h.file_path = f.file_path AND is_header
    LEFT JOIN required ON starts_with(f.file_path, feed)
),
csv_records AS (
    SELECT *, fields IS NULL OR len(fields) > len(header) AS malformed
    FROM split_lines
    JOIN csv_files USING (file_path)
    WHERE NOT is_header
),
loaded AS (
    SELECT feed, file_path, line_no,
           fields[list_position(header, 'customer_id')] AS customer_id,
           fields[list_position(header, 'name')] AS name,
           fields[list_position(header, 'country')] AS country,
           fields[list_position(header, 'order_id')] AS order_id,
           fields[list_position(header, 'order_date')] AS order_date,
           fields[list_position(header, 'amount')] AS amount,
           fields[list_position(header, 'currency')] AS currency,
           fields[list_position(header, 'payment_id')] AS payment_id,
           fields[list_position(header, 'paid_amount')] AS paid_amount,
           fields[list_position(header, 'status')] AS status,
           fields[list_position(header, 'channel')] AS channel
    FROM csv_records
    WHERE len(missing) = 0 AND NOT malformed
)
