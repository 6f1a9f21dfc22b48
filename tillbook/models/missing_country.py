"""Predict missing customer countries from order currencies and date formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import DATE_FORMATS, detect_date_format
from tillbook.operators.cleaning import normalize_text
from tillbook.operators.joins import HotKeys, lookup_join
from tillbook.sources import files
from tillbook.sources.scratch import materialize, save_table

# Lookup keys for each backoff level, from the most specific to the global fallback.
_BACKOFF_LEVELS = (["currency", "date_form"], ["currency"], ["date_form"], [])
# Minimum number of customers required for a rule with multiple keys.
_MIN_SUPPORT = 10


def get_order_preferences(
    raw_orders: DataFrame, date_forms: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each customer's most frequent `currency` and `date_form`, including invalid orders."""
    order_features = normalize_text(raw_orders).select(
        "customer_id",
        "currency",
        detect_date_format("order_date", date_forms).alias("date_form"),
    )

    def get_mode(feature: str) -> Column:
        is_candidate = (F.col("habit") == feature) & F.col("value").isNotNull()
        return F.min_by(
            "value", F.when(is_candidate, F.struct(-F.col("count"), "value"))
        ).alias(feature)

    return (
        order_features.filter(F.col("customer_id").isNotNull())
        .unpivot("customer_id", None, "habit", "value")
        .groupBy("customer_id", "habit", "value")
        .count()
        .groupBy("customer_id")
        .agg(get_mode("currency"), get_mode("date_form"))
    )


@dataclass(frozen=True)
class CountryModel:
    """Predicts the most common country among customers with the same order preferences.

    Backs off to fewer keys when no rule matches. Currencies and countries are free text, so the
    model is a lookup table rather than a classifier with a fixed set of classes.

    Attributes:
        rules: Rows of `level`, `currency`, `date_form`, the predicted `country` and its `support`.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, customers: DataFrame) -> CountryModel:
        """Fit the model on the output of `get_order_preferences`, labeled with `country`."""
        counts = customers.groupBy("currency", "date_form", "country").count()
        grouping_sets = [
            F.struct(
                F.lit(level).alias("level"),
                F.lit(_MIN_SUPPORT if len(keys) > 1 else 1).alias("needed"),
                *(
                    F.when(F.lit(name in keys), F.col(name)).alias(name)
                    for name in _BACKOFF_LEVELS[0]
                ),
            )
            for level, keys in enumerate(_BACKOFF_LEVELS)
        ]
        group_cols = ["level", "needed", *_BACKOFF_LEVELS[0]]
        rules = (
            counts.select("country", "count", F.inline(F.array(*grouping_sets)))
            .groupBy(*group_cols, "country")
            .agg(F.sum("count").alias("count"))
            .groupBy(*group_cols)
            .agg(
                F.min_by("country", F.struct(-F.col("count"), "country")).alias(
                    "country"
                ),
                F.sum("count").alias("support"),
            )
            .filter(F.col("support") >= F.col("needed"))
            .drop("needed")
        )
        return cls(materialize(rules, "country-rules"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CountryModel:
        return cls(spark.read.parquet(files.join(model_dir, "rules")))

    def save(self, model_dir: str) -> None:
        save_table(self.rules, files.join(model_dir, "rules"))

    def score(self, preferences: DataFrame) -> DataFrame:
        """Add `predicted_country`, which is null only if the training set was empty."""
        scored = preferences
        predictions = []
        hot_keys = HotKeys(preferences)
        for level, join_keys in enumerate(_BACKOFF_LEVELS):
            rules = self.rules.filter(F.col("level") == level)
            if join_keys:
                lookup_df = rules.select(
                    *join_keys, F.col("country").alias(f"_answer_{level}")
                )
                scored = lookup_join(
                    scored, lookup_df, join_keys, "left", hot_keys=hot_keys
                )
                predictions.append(F.col(f"_answer_{level}"))
            elif fallback_rule := rules.first():
                predictions.append(F.lit(fallback_rule.country))
        return scored.select(
            *preferences.columns, F.coalesce(*predictions).alias("predicted_country")
        )


def suggest_countries(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    model_dir: str,
    test_every: int = 5,
    date_forms: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Predict a country for customers with orders but no country, and for a held-out test set.

    A customer is in the test set if their last `line_no` with a country is divisible by
    `test_every`; their `known_country` can be used to measure accuracy. The remaining customers
    with a country form the training set.
    """
    line_with_country = F.when(F.col("country").isNotNull(), F.col("line_no"))
    last_line = F.max(line_with_country)
    split = (
        F.when(last_line.isNull(), "missing")
        .when(last_line % test_every == 0, "test")
        .otherwise("train")
    )
    customer_countries = (
        normalize_text(raw_customers)
        .groupBy("customer_id")
        .agg(
            split.alias("role"), F.max_by("country", line_with_country).alias("country")
        )
    )
    preferences = get_order_preferences(raw_orders, date_forms)
    customers = materialize(
        customer_countries.join(preferences, "customer_id"), "habits"
    )
    model = CountryModel.fit(customers.filter(F.col("role") == "train"))
    model.save(model_dir)
    return model.score(customers.filter(F.col("role") != "train")).select(
        "customer_id",
        "role",
        F.col("country").alias("known_country"),
        "predicted_country",
    )
