"""Tests for rerunning a job into the same directory after new input. All data is synthetic."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_matches_sql, write_data_dir, write_table
from tillbook.plans.catalog import get_area_queries
from tillbook.streaming.sources import ChangedInputError

QUERIES = get_area_queries("incremental") | get_area_queries("streams")
LAST_SECOND = datetime(2025, 12, 31, 23, 59, 59)
CUSTOMER = (10**7, "8", "Moved", "PT", LAST_SECOND)
ORDER = ("last", "8", "2025-3-3", "20", "USD", LAST_SECOND)
PAYMENT = ("last", "901", "5", "USD", "PAID", LAST_SECOND)


def write_edge_case_data(folder: Path, customers=(), orders=(), payments=()) -> str:
    """Write the edge-case dataset plus one row per feed at `LAST_SECOND` and any extra rows."""
    tables = generate_edge_case_tables()
    tables["raw_customers"] += [CUSTOMER, *customers]
    tables["raw_orders"] += [ORDER, *orders]
    tables["raw_payments"] += [PAYMENT, *payments]
    return write_data_dir(folder, **tables)


def parquet_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: os.stat(path).st_mtime_ns for path in folder.rglob("*.parquet")}


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    """Run the selected rerun checks concurrently, since each mostly waits."""

    def check_rerun(name: str, folder: Path) -> None:
        query, output_dir = QUERIES[name], folder / "out"
        query(spark, write_edge_case_data(folder / "in"), str(output_dir)).collect()
        # These rows all arrive exactly at the first run's high-water mark; two duplicate existing rows.
        data_dir = write_edge_case_data(
            folder / "in",
            customers=[(10**7 + 1, "99", "Known at last", "SE", LAST_SECOND)],
            orders=[ORDER, (None, "9", "2024-2-2", "7", "GBP", LAST_SECOND)],
            payments=[
                PAYMENT,
                ("new", "last", "20", "USD", "PAID", LAST_SECOND),
                *[("bounced", "last", "20", "USD", "FAILED", LAST_SECOND)] * 3,
            ],
        )
        assert_matches_sql(query(spark, data_dir, str(output_dir)), query, data_dir)

        mtimes_before = parquet_file_mtimes(output_dir)
        assert_matches_sql(query(spark, data_dir, str(output_dir)), query, data_dir)
        assert parquet_file_mtimes(output_dir) == mtimes_before

    selected = (item for item in request.session.items if "reruns" in item.fixturenames)
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(check_rerun, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.filterwarnings("error:rows before")
@pytest.mark.parametrize("name", QUERIES)
def test_rerun_ingests_new_rows_and_is_idempotent(reruns, name):
    reruns[name].result()


def test_late_row_before_high_water_mark_triggers_rebuild(spark, tmp_path):
    merge_query = QUERIES["paid_totals_merge"]
    merge_query(spark, write_edge_case_data(tmp_path / "in"), str(tmp_path), batches=1)
    data_dir = write_edge_case_data(
        tmp_path / "in", payments=[(*PAYMENT[:-1], datetime(2024, 5, 5))]
    )
    with pytest.warns(UserWarning, match="rebuilding"):
        assert_matches_sql(
            merge_query(spark, data_dir, str(tmp_path)), merge_query, data_dir
        )


@pytest.mark.parametrize("file_count", [1, 3])
def test_stream_ingests_new_files_but_rejects_non_append_changes(
    spark, tmp_path, file_count
):
    def write_customer_file(file_index: int, *customer_ids: str) -> None:
        rows = [
            (file_index, customer_id, None, "SE", LAST_SECOND)
            for customer_id in customer_ids
        ]
        write_table(
            tmp_path / f"raw_customers.parquet/{file_index}.parquet",
            "raw_customers",
            rows,
        )

    def run_and_count() -> int:
        return QUERIES["stream_latest_customers"](
            spark, str(tmp_path), str(tmp_path)
        ).count()

    for file_index in range(file_count):
        write_customer_file(file_index, f"first {file_index}", f"second {file_index}")
    assert run_and_count() == 2 * file_count
    write_customer_file(9, "later")
    assert run_and_count() == 2 * file_count + 1
    write_customer_file(0, "first 0")
    with pytest.raises(ChangedInputError):
        run_and_count()
