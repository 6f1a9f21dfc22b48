"""Model tests: holdout accuracy, data leakage, save/load round trips, and sparse history."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    query_cleaned_tables,
    create_df,
    collect_sorted_rows,
    sample_data_dir,
    write_data_dir,
)
from tillbook import Books
from tillbook.models.behavior_clusters import BehaviorClusters, customer_behavior
from tillbook.models.customer_value import CustomerValueModel, order_revenue
from tillbook.models.missing_country import CountryModel
from tillbook.models.payment_anomalies import AnomalyModel, payment_behavior
from tillbook.models.repurchase import RepurchaseModel
from tillbook.models.revenue_forecast import RevenueModel, backtest_daily_revenue
from tillbook.models.snapshots import build_customer_snapshots
from tillbook.models.unpaid_orders import UnpaidOrderModel
from tillbook.plans.catalog import get_area_queries
from tillbook.plans.models import queries
from tillbook.plans.models.queries import CUTOFF
from tillbook.sources.feeds import FEEDS


@pytest.fixture
def data_dir():
    return sample_data_dir("sf0.01")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def rows_without_prediction(result: pd.DataFrame) -> list[tuple]:
    """Return the rows as tuples, excluding the last column (the prediction)."""
    return list(result.iloc[:, :-1].itertuples(index=False, name=None))


def assert_same_scores(rescored, result: pd.DataFrame, score_col: str) -> None:
    assert sorted(rescored.toPandas()[score_col]) == pytest.approx(
        sorted(result[score_col])
    )


def read_raw_tables(data_dir: str) -> dict[str, list[tuple]]:
    tables = {}
    for feed in FEEDS:
        records = pq.read_table(Path(data_dir) / f"{feed.table}.parquet").to_pylist()
        tables[feed.table] = [tuple(record.values()) for record in records]
    return tables


def write_skewed_data(
    data_dir: str, output_dir: Path, day: str, orders: int, payments: int
) -> str:
    """Copy the dataset, adding a synthetic order for the customer with the most orders.

    `orders` and `payments` set how many order and payment rows share the new order ID.
    """
    tables = read_raw_tables(data_dir)
    received_at = datetime.fromisoformat(day)
    [(top_customer_id,)] = query_cleaned_tables(
        data_dir, "SELECT mode(customer_id) FROM enriched"
    )
    tables["raw_orders"] += [
        ("flood", top_customer_id, day, "80", "USD", received_at)
    ] * orders
    tables["raw_payments"] += [
        (None, "flood", "80", "USD", "PAID", received_at)
    ] * payments
    return write_data_dir(output_dir, **tables)


@pytest.mark.parametrize("trouble", ["none", "unpaid copies", "one id for many orders"])
def test_unpaid_order_model_beats_customer_unpaid_rate_baseline(
    spark, data_dir, tmp_path, trouble
):
    if trouble == "unpaid copies":
        data_dir = write_skewed_data(
            data_dir, tmp_path / "data", "2025-05-05", orders=9000, payments=0
        )
    elif trouble == "one id for many orders":
        tables = read_raw_tables(
            write_skewed_data(
                data_dir, tmp_path / "paid", "2025-05-05", orders=1, payments=1
            )
        )
        tables["raw_orders"][::3] = [
            ("flood", *row[1:]) for row in tables["raw_orders"][::3]
        ]
        data_dir = write_data_dir(tmp_path / "data", **tables)
    result = queries.unpaid_order_model(spark, data_dir, str(tmp_path)).toPandas()
    sql = """
        SELECT order_id, customer_id, order_date, NOT is_paid
        FROM enriched WHERE order_id NOTNULL"""
    orders = query_cleaned_tables(data_dir, sql)
    assert_same_rows(
        rows_without_prediction(result),
        [order for order in orders if order[2] >= CUTOFF],
    )

    history = pd.DataFrame(orders, columns=result.columns[:4])
    history = history[history.order_date < CUTOFF]
    unpaid_rates = result.customer_id.map(history.groupby("customer_id").unpaid.mean())
    baseline = area_under_roc(result.unpaid, unpaid_rates.fillna(history.unpaid.mean()))
    assert area_under_roc(result.unpaid, result.p_unpaid) > baseline
    assert result.p_unpaid.mean() == pytest.approx(result.unpaid.mean(), abs=0.04)

    is_new = (F.col("order_date") >= CUTOFF) & F.col("order_id").isNotNull()
    new_orders = Books.open(spark, data_dir).orders_with_country.filter(is_new)
    model = UnpaidOrderModel.load(spark, str(tmp_path / "unpaid_order_model"))
    rescored = model.score(new_orders)
    assert_same_scores(rescored, result, "p_unpaid")


def test_repurchase_model_matches_recency_baseline_and_is_calibrated(
    spark, data_dir, tmp_path
):
    result = queries.repurchase_model(spark, data_dir, str(tmp_path)).toPandas()
    sql = f"""
        SELECT customer_id,
               DATE '{CUTOFF}' - max(order_date) FILTER (order_date < '{CUTOFF}') AS days,
               bool_or(order_date BETWEEN '{CUTOFF}' AND '2025-12-31')
        FROM enriched GROUP BY customer_id HAVING days NOTNULL"""
    assert_same_rows(
        rows_without_prediction(result), query_cleaned_tables(data_dir, sql)
    )

    baseline = area_under_roc(result.reordered, -result.recency_days)
    assert area_under_roc(result.reordered, result.p_reorder) > baseline - 0.01
    assert result.p_reorder.mean() == pytest.approx(result.reordered.mean(), abs=0.05)

    snapshots = build_customer_snapshots(Books.open(spark, data_dir).orders, CUTOFF)
    model = RepurchaseModel.load(spark, str(tmp_path / "repurchase_model"))
    rescored = model.score(snapshots)
    assert_same_scores(rescored, result, "p_reorder")


def test_customer_value_model_beats_previous_quarter_baseline(
    spark, data_dir, tmp_path
):
    result = queries.customer_value_forecast(spark, data_dir, str(tmp_path)).toPandas()
    sql = f"""
        SELECT customer_id,
               sum(if(order_date BETWEEN '2025-07-01' AND '2025-09-30', total_paid_usd, 0))::DOUBLE,
               sum(if(order_date BETWEEN '{CUTOFF}' AND '2025-12-31', total_paid_usd, 0))::DOUBLE
        FROM enriched GROUP BY customer_id HAVING min(order_date) < '{CUTOFF}'"""
    assert_same_rows(
        rows_without_prediction(result), query_cleaned_tables(data_dir, sql)
    )

    mae = (
        result[["predicted_usd", "previous_usd"]]
        .sub(result.actual_usd, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_usd < mae.previous_usd
    assert 0.6 < result.predicted_usd.sum() / result.previous_usd.sum() < 1.5

    model = CustomerValueModel.load(spark, str(tmp_path / "customer_value_forecast"))
    snapshots = model.snapshots(
        order_revenue(Books.open(spark, data_dir).enriched), CUTOFF
    )
    assert_same_scores(model.score(snapshots), result, "predicted_usd")


def test_customer_value_blend_is_saved_with_model_and_can_be_disabled(
    spark, data_dir, tmp_path
):
    data_dir = write_skewed_data(
        data_dir, tmp_path / "data", "2025-09-05", orders=1, payments=25_000
    )
    with pytest.warns(UserWarning, match="blending"):
        result = queries.customer_value_forecast(
            spark, data_dir, str(tmp_path)
        ).toPandas()
    model = CustomerValueModel.load(spark, str(tmp_path / "customer_value_forecast"))
    snapshots = model.snapshots(
        order_revenue(Books.open(spark, data_dir).enriched), CUTOFF
    )
    assert model.blend_share > 0.4
    assert_same_scores(model.score(snapshots), result, "predicted_usd")

    unblended_total = (
        model.score(snapshots, blend=False).agg(F.sum("predicted_usd")).first()[0]
    )
    assert unblended_total == pytest.approx(result.actual_usd.sum(), rel=0.35)


def test_snapshots_support_unbounded_lookback(spark):
    days = [CUTOFF - timedelta(n) for n in (1000, 921, 920)]
    orders = create_df(
        spark, "customer_id string, order_date date", [("1", day) for day in days]
    )
    snapshots = build_customer_snapshots(orders, CUTOFF, None)
    counts = collect_sorted_rows(
        snapshots.select("periods_back", "orders", "next_orders")
    )
    assert counts == [(periods_back, 3, 0) for periods_back in range(10)] + [(10, 2, 1)]


def test_fit_warns_when_it_does_not_converge(spark, awkward_dir):
    snapshots = build_customer_snapshots(Books.open(spark, awkward_dir).orders, CUTOFF)
    with pytest.warns(UserWarning, match="did not converge"):
        RepurchaseModel.fit(snapshots, max_iterations=1)


@pytest.mark.parametrize(
    ("day", "orders", "payments"),
    [("2025-05-05", 1, 9000), ("2025-05-05", 9000, 1), ("2025-09-05", 1, 9000)],
)
@pytest.mark.filterwarnings("ignore:the model expects")
def test_customer_value_model_is_robust_to_outlier_order(
    spark, data_dir, tmp_path, day, orders, payments
):
    data_dir = write_skewed_data(data_dir, tmp_path, day, orders, payments)
    result = queries.customer_value_forecast(spark, data_dir).toPandas()
    mae = (
        result[["predicted_usd", "previous_usd"]]
        .sub(result.actual_usd, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_usd < mae.previous_usd
    assert 0.5 < result.predicted_usd.sum() / result.previous_usd.sum() < 1.5


@pytest.mark.parametrize("last_week", [10.0, 1000.0])
def test_backtest_partially_adjusts_to_level_shift(spark, tmp_path, last_week):
    daily = create_df(
        spark,
        "date date, country string, total_orders int, total_revenue_usd double",
        [
            (CUTOFF + timedelta(n), "SE", 10, 100.0 if n < -7 else last_week)
            for n in range(-99, 0)
        ],
    )
    with pytest.warns(UserWarning, match="blending"):
        result = backtest_daily_revenue(daily, CUTOFF, str(tmp_path)).toPandas()
    assert_same_scores(
        RevenueModel.load(spark, str(tmp_path)).forecast(), result, "forecast_usd"
    )
    assert result.forecast_usd.between(*sorted([100, last_week])).all()
    assert 0.5 < result.forecast_usd.sum() / result.baseline_usd.sum() < 2


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    result = queries.daily_revenue_forecast(spark, data_dir).toPandas()
    sql = f"""
        SELECT country, order_date - DATE '{CUTOFF}', round_even(sum(total_paid_usd), 2)::DOUBLE
        FROM enriched GROUP BY ALL"""
    daily = defaultdict(
        float,
        {(country, n): usd for country, n, usd in query_cleaned_tables(data_dir, sql)},
    )
    expected = [
        (country, CUTOFF + timedelta(n), daily[country, n], daily[country, n % 7 - 7])
        for country in {country for country, n in daily if n < 0}
        for n in range(28)
    ]
    assert_same_rows(rows_without_prediction(result), expected)

    errors = (
        result[["forecast_usd", "baseline_usd"]]
        .sub(result.actual_usd, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_usd < errors.baseline_usd
    assert 0.6 < result.forecast_usd.sum() / result.baseline_usd.sum() < 1.5


@pytest.mark.filterwarnings("ignore:the model expects")
def test_revenue_forecast_captures_weekly_seasonality_and_trend_despite_outlier(spark):
    def expected_revenue(day_offset):
        is_weekend = (CUTOFF + timedelta(day_offset)).weekday() >= 5
        return (1000.0 + 2 * day_offset) * (0.5 if is_weekend else 1)

    history = {n: expected_revenue(n) for n in range(-200, 0)} | {-3: 10**6}
    daily = create_df(
        spark,
        "date date, country string, total_orders int, total_revenue_usd double",
        [(CUTOFF + timedelta(n), "SE", 10, usd) for n, usd in history.items()],
    )
    forecast = [
        row[-1]
        for row in collect_sorted_rows(
            RevenueModel.fit(daily, CUTOFF).forecast(blend=False)
        )
    ]
    assert forecast == pytest.approx([expected_revenue(n) for n in range(28)], rel=0.05)
    assert forecast[21] > forecast[0]


def test_revenue_forecast_gives_old_history_decayed_weight(spark):
    daily = create_df(
        spark,
        "date date, country string, total_orders int, total_revenue_usd double",
        [(CUTOFF - timedelta(n), "SE", 10, 1000.0) for n in range(141, 148)],
    )
    forecast = RevenueModel.fit(daily, CUTOFF).forecast(days=7).toPandas()
    assert forecast.forecast_usd.between(1, 1000 * 0.2 * 0.8**20).all()


def squared_distances(
    points: np.ndarray, clusters: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    codes, labels = pd.factorize(clusters)
    centroids = np.array(
        [points[codes == code].mean(axis=0) for code in range(len(labels))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(points)), codes], distances.min(axis=1)


def test_behavior_clusters_have_lower_inertia_than_fixed_segments(
    spark, data_dir, tmp_path
):
    result = queries.customer_behavior_clusters(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    sql = """
        SELECT customer_id, count(*), sum(total_paid_usd)::DOUBLE, avg(is_paid::INT)
        FROM enriched GROUP BY ALL"""
    assert_same_rows(
        rows_without_prediction(result), query_cleaned_tables(data_dir, sql)
    )

    spend = result.revenue_usd.clip(lower=0)
    points = np.c_[np.log1p(result.order_count), np.log1p(spend), result.paid_share]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assigned_dist, nearest_dist = squared_distances(points, result.cluster)
    baseline_dist, _ = squared_distances(
        points, pd.cut(spend, [-1, 0, 50, 200, np.inf])
    )
    assert set(result.cluster) == {0, 1, 2, 3}
    assert (
        assigned_dist == nearest_dist
    ).mean() > 0.99 and assigned_dist.sum() < baseline_dist.sum()

    behavior = customer_behavior(Books.open(spark, data_dir).enriched)
    model = BehaviorClusters.load(spark, str(tmp_path / "customer_behavior_clusters"))
    rescored = model.score(behavior)
    assert_same_scores(rescored, result, "cluster")


def test_four_distinct_points_yield_four_clusters_despite_imbalance(spark):
    rows = [(1, 10.0, 1.0)] * 500 + [
        (1, 10.01, 1.0),
        (1, 10.02, 1.0),
        (90, 9000.0, 1.0),
    ]
    behavior = create_df(
        spark, "order_count int, revenue_usd double, paid_share double", rows
    )
    scored = BehaviorClusters.fit(behavior).score(behavior).distinct()
    assert sorted(row.cluster for row in scored.collect()) == [0, 1, 2, 3]


def test_country_model_beats_currency_only_baseline(spark, data_dir, tmp_path):
    result = queries.missing_country_model(spark, data_dir, str(tmp_path)).toPandas()
    sql = """
        SELECT customer_id, if(line_no ISNULL, 'missing', if(line_no % 5 = 0, 'test', 'train')),
               country, currency
        FROM (SELECT customer_id, mode(currency ORDER BY currency) AS currency
              FROM parsed_orders GROUP BY ALL)
        SEMI JOIN parsed_customers USING (customer_id)
        LEFT JOIN customers USING (customer_id)"""
    customers = pd.DataFrame(
        query_cleaned_tables(data_dir, sql),
        columns=["id", "role", "country", "currency"],
    )
    train, test = (customers[customers.role == role] for role in ("train", "test"))
    assert_same_rows(
        rows_without_prediction(result),
        rows_without_prediction(customers[customers.role != "train"]),
    )
    assert set(result.predicted_country) <= set(train.country)

    mode_by_currency = train.groupby("currency").country.agg(
        lambda countries: countries.mode()[0]
    )
    test_predictions = result[result.role == "test"]
    baseline = (test.currency.map(mode_by_currency) == test.country).mean()
    assert (
        test_predictions.predicted_country == test_predictions.known_country
    ).mean() > baseline

    features = create_df(
        spark, "currency string, date_form string", [("JPY", "unseen"), (None, None)]
    )
    predictions = CountryModel.load(
        spark, str(tmp_path / "missing_country_model")
    ).score(features)
    assert collect_sorted_rows(predictions) == [
        (None, None, "US"),
        ("JPY", "unseen", "JP"),
    ]


def test_injected_payment_anomalies_rank_in_top_percentile(spark, data_dir, tmp_path):
    tables = read_raw_tables(data_dir)
    # Synthetic anomalies: card testing, a large overpayment, and payments in many currencies.
    anomalies = {
        "testing": [("1", "USD", "FAILED")] * 300 + [("30", "USD", "PAID")],
        "overpaid": [("900000", "USD", "PAID")],
        "hopping": [
            ("9", code, "PAID") for code in "EUR GBP JPY CHF SEK BRL CAD".split()
        ],
    }
    received_at = datetime(2025, 5, 5)
    tables["raw_customers"].append((-1, "planted", "Planted", "US", received_at))
    for order_id, attempts in anomalies.items():
        tables["raw_orders"].append(
            (order_id, "planted", "2025-05-05", "30", "USD", received_at)
        )
        tables["raw_payments"] += [
            (None, order_id, *attempt, received_at) for attempt in attempts
        ]
    data_dir = write_data_dir(tmp_path / "data", **tables)
    model_dir = str(tmp_path / "model")

    result = (
        queries.payment_anomaly_scores(spark, data_dir, model_dir)
        .sort("place")
        .toPandas()
    )

    assert (
        list(result.place) == list(range(1, len(result) + 1))
        and result.order_id.is_unique
    )
    assert result.anomaly_score.is_monotonic_decreasing
    scored_anomalies = result.set_index("order_id").loc[list(anomalies)]
    assert (scored_anomalies.place <= len(result) / 100).all()
    assert scored_anomalies.main_reason["hopping"] == "other_currencies"

    books = Books.open(spark, data_dir)
    behavior = payment_behavior(books.latest_orders, books.payments)
    model = AnomalyModel.load(spark, f"{model_dir}/payment_anomaly_scores")
    assert_same_scores(model.score(behavior), result, "anomaly_score")


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (queries.unpaid_order_model, ["order_id", "customer_id", "order_date"]),
        (queries.repurchase_model, ["customer_id"]),
        (queries.customer_value_forecast, ["customer_id"]),
        (queries.daily_revenue_forecast, ["country", "date"]),
    ],
)
def test_orders_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, spark_as_if_large, awkward_dir, tmp_path, query, key
):
    tables = generate_edge_case_tables()
    received_at = datetime(2025, 10, 1)
    for n in range(8, 60):
        tables["raw_orders"].append(
            (f"later {n}", str(n), str(CUTOFF), "5000", "USD", received_at)
        )
        tables["raw_payments"].append(
            (None, f"later {n}", "5000", "USD", "PAID", received_at)
        )

    def get_predictions(session, data_dir):
        result = query(session, data_dir).toPandas()
        return result.groupby(key)[result.columns[-1]].sum()

    original = get_predictions(spark, awkward_dir)
    with_future_orders = get_predictions(
        spark_as_if_large, write_data_dir(tmp_path, **tables)
    )
    assert len(original) > 20
    assert list(with_future_orders[original.index]) == pytest.approx(
        list(original), rel=1e-5, abs=1e-9
    )


@pytest.mark.parametrize("name", get_area_queries("models"))
def test_models_handle_empty_input_and_single_customer(
    spark, empty_dir, tmp_path, name
):
    query = get_area_queries("models")[name]
    received_at = datetime(2025, 1, 1)
    assert query(spark, empty_dir).isEmpty()

    days = (date(1970, 1, 1), CUTOFF)
    orders = [
        (f"{customer_id} {day}", customer_id, str(day), "5", "USD", received_at)
        for customer_id in "12"
        for day in days
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_customers=[
            (1, "1", "Only", "SE", received_at),
            (2, "2", "Stateless", None, received_at),
        ],
        raw_orders=orders,
        raw_payments=[
            (None, f"1 {CUTOFF}", usd, "USD", "PAID", received_at)
            for usd in ("-5", "-9e13")
        ],
    )
    result = query(spark, data_dir).drop("known_country", "main_reason").toPandas()
    assert len(result) > 0 and result.notna().all(axis=None)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
