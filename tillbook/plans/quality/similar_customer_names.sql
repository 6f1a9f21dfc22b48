WITH {{cleaned_tables}},
names AS (
    SELECT country, regexp_replace(lower(name), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g') AS folded,
           count(*) AS customers
    FROM customers
    WHERE name IS NOT NULL
    GROUP BY ALL
),
deletions AS (
    SELECT *, md5(left(folded, place - 1) || substr(folded, place + 1)) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(folded))) AS place FROM names)
),
pairs(country, one, other) AS (
    SELECT country, a.folded, b.folded
    FROM deletions a
    JOIN deletions b USING (country, place, rest)
    WHERE a.folded < b.folded
    UNION
    SELECT a.country, least(a.folded, b.folded), greatest(a.folded, b.folded)
    FROM deletions a
    JOIN names b ON b.country = a.country AND md5(b.folded) = a.rest
)
SELECT pairs.country, one AS name_a, other AS name_b, a.customers AS customers_a,
       b.customers AS customers_b
FROM pairs
JOIN names a ON a.country = pairs.country AND a.folded = one
JOIN names b ON b.country = pairs.country AND b.folded = other
