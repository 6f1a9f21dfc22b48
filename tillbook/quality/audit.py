"""Samples of orders for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordering import top_n_per_group

_STRATUM_COLUMNS = ["country", "currency"]


def order_audit_sample(
    orders: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a random sample of orders, stratified by country and currency.

    Order ids must be unique. Orders are ranked by a seeded hash of their id, so the same seed
    gives the same sample regardless of partitioning. `weight` is the number of orders that each
    sampled order represents.
    """
    sort_key = F.xxhash64(F.lit(seed), "order_id")
    sample = top_n_per_group(
        orders, _STRATUM_COLUMNS, [sort_key, "order_id"], per_stratum, "draw_no"
    )
    stratum_sizes = orders.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sample.join(stratum_sizes, _STRATUM_COLUMNS).select(
        *_STRATUM_COLUMNS,
        "draw_no",
        "order_id",
        "order_date",
        "amount",
        "stratum_size",
        weight.alias("weight"),
    )
