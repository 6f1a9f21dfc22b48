"""Tests for the CLI, using a synthetic single-customer dataset."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import csv_records, write_data_dir, write_table
from tillbook.cli import main
from tillbook.models.repurchase import RepurchaseModel
from tillbook.plans.catalog import get_all_queries

pytestmark = pytest.mark.usefixtures("spark")

EXPORTS = {
    "customers": "customer_id,name,country\n1,Only,ch\n",
    "orders": (
        "order_id,customer_id,order_date,amount,currency\nA,1,3.2.2025,8,CHF\nB,1,2025-2-3,5,EUR\n"
    ),
    "payments": "payment_id,order_id,paid_amount,currency,status\nP,A,6,chf,paid\n",
}


@pytest.fixture
def exports(tmp_path):
    for feed, text in EXPORTS.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "1.csv").write_text(text)
        (tmp_path / "in" / f"{feed}.csv").write_text(text)
    return str(tmp_path / "in")


@pytest.mark.parametrize(("command", "count"), [("reports", 11), ("csv-reports", 3)])
def test_report_jobs_use_custom_rates_and_date_formats(
    exports, tmp_path, capsys, command, count
):
    rule_args = ["--rates", "chf=1.25", "--date-forms", "d.M.yyyy"]
    main([command, exports, str(tmp_path / "out"), *rule_args])
    assert csv_records(tmp_path / "out/daily_revenue_by_country") == [
        {
            "date": "2025-02-03",
            "country": "CH",
            "total_orders": "1",
            "total_revenue_usd": "7.50",
        }
    ]
    assert f"Wrote {count} reports" in capsys.readouterr().out


def test_query_accepts_query_specific_options(spark, exports, tmp_path):
    output_path = str(tmp_path / "aging")
    main(
        [
            "query",
            "receivables_aging",
            exports,
            "--as-of",
            "2025-03-15",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).collect() == [("CH", "31-60", 1, 1, 5.5)]


def test_queries_match_reports_with_custom_rules(spark, exports, tmp_path):
    options = ["--rates", "chf=1.25", "--date-forms", "d.M.yyyy", "--show", "0"]
    main(["reports", exports, str(tmp_path / "out"), *options])
    for name, metric in ("country_metrics", "total_revenue_usd"), (
        "order_payment_gap",
        "gap_usd",
    ):
        main(["query", name, exports, "--save", str(tmp_path / name), *options])
        [record] = csv_records(tmp_path / "out" / name)
        assert (
            spark.read.parquet(str(tmp_path / name)).first()[metric]
            == float(record[metric])
            > 0
        )


def test_model_query_requires_output_dir(spark, exports, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "repurchase_model", exports])
    assert "--output-dir" in capsys.readouterr().err
    main(["query", "repurchase_model", exports, "--output-dir", str(tmp_path)])
    assert RepurchaseModel.load(
        spark, str(tmp_path / "repurchase_model")
    ).classifier.numFeatures


def test_malformed_csv_exits_with_error_unless_quarantined(exports, tmp_path, capsys):
    Path(exports, "orders.csv").write_text(EXPORTS["orders"].replace("A,1", 'A,"1'))
    with pytest.raises(SystemExit):
        main(["query", "clean_orders", exports])
    assert "Damaged CSV record" in capsys.readouterr().err.splitlines()[-1]
    main(["query", "clean_orders", exports, "--quarantine", str(tmp_path)])
    assert "EUR" in capsys.readouterr().out and (tmp_path / "damaged_orders").exists()


def test_streaming_job_processes_available_files(tmp_path, capsys):
    payment = ("P-once", "A", "6", "USD", "PAID", datetime(2025, 2, 3))
    for name in "12":
        write_table(
            tmp_path / f"in/raw_payments.parquet/{name}.parquet",
            "raw_payments",
            [payment],
        )
    main(
        [
            "stream",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--job",
            "payment-dedup",
        ]
    )
    assert capsys.readouterr().out.count("P-once") == 1


def test_fact_table_is_built_once_then_refreshed_incrementally(tmp_path, capsys):
    def run_refresh(*options, payments=()):
        data_dir = write_data_dir(
            tmp_path / "in",
            raw_customers=[(1, "1", "Only", "CH", received_at)],
            raw_orders=[
                (month, "1", f"2025-{month}-1", "5", "USD", received_at)
                for month in "12"
            ],
            raw_payments=payments,
        )
        main(["refresh", data_dir, str(tmp_path / "out"), *options])
        return capsys.readouterr().out

    received_at = datetime(2025, 2, 3)
    assert "2025-02-01" in run_refresh()
    zero_payments = [("P", "1", "0", "USD", "PAID", datetime(2025, 3, 1, 6))]
    stdout = run_refresh("--since", "2025-03-01T06:00", payments=zero_payments)
    assert stdout == "Months rewritten: 2025-01\n"


def test_missing_input_exits_with_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["reports", str(tmp_path), str(tmp_path / "out")])
    assert exc_info.value.code == 1 and "found neither" in capsys.readouterr().err


def test_error_names_missing_query_specific_column(exports, capsys):
    with pytest.raises(SystemExit):
        main(["query", "duplicate_payments", exports])
    assert "received_at" in capsys.readouterr().err.splitlines()[-1]


def test_docs_list_every_query():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", docs, re.M) == list(get_all_queries())
