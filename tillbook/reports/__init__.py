"""Reports over the order fact table and the payment feed.

Each report accepts any DataFrame with the required columns. Revenue is the amount paid, attributed
to the order date; unpaid orders are included with revenue 0. `total_orders` counts the rows with
a non-null order id. Monetary values are returned as decimals.
"""
