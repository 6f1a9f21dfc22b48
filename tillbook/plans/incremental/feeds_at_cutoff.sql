-- Common table expressions that hide the rows received from `cutoff.moment` on.
raw_customers AS (SELECT r.* FROM raw_customers r, cutoff WHERE received_at < moment),
raw_orders AS (SELECT r.* FROM raw_orders r, cutoff WHERE received_at < moment),
raw_payments AS (SELECT r.* FROM raw_payments r, cutoff WHERE received_at < moment)
