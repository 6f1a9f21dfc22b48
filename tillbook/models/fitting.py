"""Shared helpers for feature engineering, model fitting and scoring."""

import warnings
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column

# Maximum factor by which a blended forecast total may differ from the last period's total.
REACH = 1.9


def feature_vector(features: Iterable[ColumnOrName]) -> Column:
    """Assemble numeric or boolean columns into an MLlib vector."""
    return array_to_vector(
        F.array(*(as_column(feature).cast("double") for feature in features))
    )


def stepped_log(value: ColumnOrName, step: float = 0.125) -> Column:
    """Round `log1p(value)` to a multiple of `step`, so similar rows get identical features."""
    return F.rint(F.log1p(value) / step) * step


def to_weighted_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate training examples, storing each one's row count as `weight`.

    Fitting on these is equivalent to fitting on all rows, but the cost per iteration barely
    grows with the input size.
    """
    return examples.groupBy(*examples.columns).agg(
        F.count("*").cast("double").alias("weight")
    )


def with_prior(
    examples: DataFrame, prior: Sequence[tuple[list[float], float]]
) -> DataFrame:
    """Append (features, label) pseudo-observations to rows of `features`, `label` and `weight`.

    Each has a weight of 1. This is negligible next to real data, but gives a new shop with no
    history or only one label value a sensible model instead of an error.
    """
    prior_structs = (
        F.struct(F.lit(values).alias("values"), F.lit(label).alias("label"))
        for values, label in prior
    )
    prior_df = (
        examples.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(F.array(*prior_structs)))
        .select(array_to_vector("values"), "label", F.lit(1.0))
    )
    return examples.select("features", F.col("label").cast("double"), "weight").union(
        prior_df
    )


def fit_classifier(
    examples: DataFrame, feature_count: int, max_iterations: int = 100
) -> LogisticRegressionModel:
    """Fit a weighted, lightly regularized logistic regression of boolean `label` on `features`.

    If it does not converge within `max_iterations`, the model is returned with a warning.
    """
    zero_features = [0.0] * feature_count
    training = with_prior(examples, [(zero_features, 0.0), (zero_features, 1.0)])
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    model = regression.setMaxIter(max_iterations).fit(training)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the fit did not converge in {max_iterations} iterations", stacklevel=2
        )
    return model


def blend_share(
    df: DataFrame, forecast_col: str, last_actual_col: str, max_ratio: float = REACH
) -> float:
    """Return the minimum blend weight that puts the forecast within `max_ratio` of last period.

    The models discount values that deviate from history. This handles mistyped amounts, but
    would also smooth out a real business-wide spike or drop. The weight is 0 unless the two
    totals differ by more than a factor of `max_ratio`, in which case a warning is also issued.
    """
    naive_forecast = blend_forecast(F.lit(0.0), last_actual_col, 1.0)
    forecast_total, last_total = df.agg(
        F.sum(forecast_col), F.sum(naive_forecast)
    ).first()
    if (
        not last_total
        or last_total / max_ratio <= forecast_total <= last_total * max_ratio
    ):
        return 0.0
    target_total = min(
        max(forecast_total, last_total / max_ratio), last_total * max_ratio
    )
    warnings.warn(
        f"the model expects {forecast_total:,.0f} after a period of {last_total:,.0f}; "
        f"blending with that period makes it {target_total:,.0f}",
        stacklevel=2,
    )
    return (target_total - forecast_total) / (last_total - forecast_total)


def blend_forecast(
    forecast: Column, last_actual_col: str, weight: Column | float
) -> Column:
    """Blend the forecast with the last actual value (floored at 0), giving the latter `weight`."""
    return (1 - weight) * forecast + weight * F.greatest(
        F.col(last_actual_col).cast("double"), F.lit(0.0)
    )


def with_probability(
    classifier: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive class probability as `output_col` and drop `features`."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    return classifier.transform(df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )
