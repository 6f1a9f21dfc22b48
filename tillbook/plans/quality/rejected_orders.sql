WITH {{cleaned_tables}}
SELECT unnest(raw), reason FROM parsed_orders WHERE reason IS NOT NULL
