-- The fixed rates, and the accepted date forms in order of precedence.
rates(currency, rate) AS (VALUES ('USD', 1.0), ('EUR', 1.1), ('GBP', 1.3)),
date_forms(precedence, form, shape) AS ({{standard_date_forms}})
