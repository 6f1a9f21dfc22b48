"""Customer, order and revenue models.

Model classes implement `fit`, `save`, `load` and `score`. The `backtest_` functions train on
orders dated before a cutoff and return predictions alongside the actual outcomes.
"""
