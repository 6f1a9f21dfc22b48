WITH {{cleaned_tables}}
SELECT unnest(raw), reason FROM parsed_payments WHERE reason IS NOT NULL
