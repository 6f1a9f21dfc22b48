WITH RECURSIVE {{cleaned_tables}},
labels(state) AS (SELECT segment FROM segments UNION ALL VALUES ('negative'), ('inactive')),
active AS (
    SELECT customer_id, step, coalesce(segment, 'negative') AS state
    FROM (
        SELECT customer_id, date_diff('month', DATE '2024-01-01', month) AS step,
               sum(total_paid_usd) AS usd
        FROM enriched
        WHERE year(month) IN (2024, 2025)
        GROUP BY ALL
    )
    LEFT JOIN segments ON usd > above AND (usd <= up_to OR up_to IS NULL)
),
states AS (
    SELECT customer_id, step, coalesce(state, 'inactive') AS state
    FROM (SELECT customer_id, unnest(range(min(step), 24)) AS step FROM active GROUP BY customer_id)
    LEFT JOIN active USING (customer_id, step)
),
observed AS (
    SELECT a.state, b.state AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM states a
    JOIN states b ON b.customer_id = a.customer_id AND b.step = a.step + 1
    GROUP BY a.state, b.state
),
chances AS (
    SELECT state, next_state, chance FROM observed
    UNION ALL
    SELECT state, state, (state NOT IN (SELECT state FROM observed))::DOUBLE FROM labels
),
projection(months_ahead, segment, share) AS (
    SELECT 0, labels.state, count(customer_id) / sum(count(customer_id)) OVER ()
    FROM labels
    LEFT JOIN states ON states.state = labels.state AND step = 23
    WHERE EXISTS (SELECT * FROM states)
    GROUP BY labels.state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(share * chance)
    FROM projection
    JOIN chances ON state = segment
    WHERE months_ahead < 12
    GROUP BY months_ahead, next_state
)
SELECT * FROM projection
