"""Entity resolution for customer accounts that probably belong to the same person."""

from collections.abc import Sequence
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_name
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.typos import find_one_edit_pairs
from tillbook.sources.scratch import materialize

# Normalized names that many unrelated people share.
PLACEHOLDER_NAMES = ("guest",)


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Find pairs of normalized names in the same country that are one edit apart."""
    name_counts = (
        customers.filter(F.col("name").isNotNull())
        .groupBy("country", normalize_name("name").alias("name"))
        .agg(F.count("*").alias("customers"))
    )
    return find_one_edit_pairs(name_counts, "country", "name").select(
        "a.country",
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.customers").alias("customers_a"),
        F.col("b.customers").alias("customers_b"),
    )


def cluster_duplicate_accounts(
    customers: DataFrame, placeholder_names: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Cluster accounts transitively linked by id stem or by name within a country.

    The cluster id is its smallest customer id. Accounts that share a match key are represented by
    their smallest id (`hub`), and only an account with two different hubs adds an edge. A name
    shared by millions is therefore a single node, and connected components runs on a small
    fraction of the accounts.
    """
    name = normalize_name("name")
    stem_key = F.struct(
        F.lit("").alias("scope"), id_stem(F.col("customer_id")).alias("trait")
    )
    name_key = F.struct(
        F.col("country").alias("scope"),
        F.when(~name.isin(*placeholder_names), name).alias("trait"),
    )
    match_keys = customers.select("customer_id", F.inline(F.array(stem_key, name_key)))
    match_keys = materialize(match_keys.filter(F.col("trait") != ""), "identity-traits")
    hubs = (
        match_keys.groupBy("scope", "trait")
        .agg(F.min("customer_id").alias("hub"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = materialize(
        lookup_join(match_keys, hubs, ["scope", "trait"], spread_by=["customer_id"])
        .groupBy("customer_id")
        .agg(F.min("hub").alias("hub"), F.max("hub").alias("other_hub")),
        "linked-accounts",
    )
    components = connected_components(edges, "hub", "other_hub").toDF("hub", "root")
    members = lookup_join(
        edges, components, "hub", "left", spread_by=["customer_id"]
    ).select("customer_id", F.coalesce("root", "hub").alias("cluster_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(
        members, cluster_sizes, "cluster_id", spread_by=["customer_id"]
    )
    return (
        customers.select("customer_id")
        .join(clustered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def id_stem(customer_id: Column) -> Column:
    """Strip trailing ASCII letters, then leading zeros, from the id."""
    return F.ltrim(F.rtrim(customer_id, F.lit(ascii_letters)), F.lit("0"))
