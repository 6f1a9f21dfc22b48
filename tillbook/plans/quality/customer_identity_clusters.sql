WITH RECURSIVE {{cleaned_tables}},
accounts AS (
    SELECT customer_id, country,
           nullif(ltrim(regexp_replace(customer_id, '[A-Za-z]+$', ''), '0'), '') AS stem,
           nullif(regexp_replace(lower(name), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), 'guest')
               AS folded
    FROM customers
),
links(one, other) AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (stem)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (country, folded)
),
reachable(customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
