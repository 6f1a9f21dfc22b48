{{enriched_orders}}
