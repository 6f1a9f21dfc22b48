"""Tests for reading and writing CSV files. Malformed lines and unusual names are synthetic."""

import gzip
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.support import csv_records, create_df, collect_sorted_rows, settings
from tillbook.functions.money import USD
from tillbook.operators.cleaning import clean_customers
from tillbook.sources.csv_delivery import CsvDelivery, read_lines
from tillbook.sources.csv_exports import CsvOptions, DamagedCsvError
from tillbook.sources.csv_tables import with_record_position, write_csv
from tillbook.sources.feeds import (
    CUSTOMERS,
    ORDERS,
    MissingColumnsError,
    read_csv_feed,
    read_feed,
)

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "1",
}
HEADER = "customer_id,name,country\n"


def test_deduplication_keeps_last_record_across_files_and_splits(spark, tmp_path):
    for name, count in ("a", 400), ("b", 150):
        lines = (f"{n % 200},{name}{n},SE\n" for n in range(count))
        (tmp_path / f"{name}.csv").write_text(HEADER + "".join(lines))
    with settings(spark, TINY_SPLITS_CONF):
        df = read_csv_feed(spark, str(tmp_path), CUSTOMERS)
        assert df.rdd.getNumPartitions() > 10
        names = dict(
            collect_sorted_rows(clean_customers(df).select("customer_id", "name"))
        )
    assert names == {str(n): f"b{n}" if n < 150 else f"a{n + 200}" for n in range(200)}


def test_fields_stay_strings_and_only_configured_tokens_become_null(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}country,customer_id,name\r\nNA,007,"Two\nlines, ""quoted"" \\"\r\n'
    (tmp_path / "customers.csv").write_bytes(text.encode())
    name = 'Two\nlines, "quoted" \\'
    for null_tokens, country in ((), "NA"), (("NA",), None):
        df = read_feed(
            spark, str(tmp_path), CUSTOMERS, CsvOptions(null_tokens, ("customers",))
        )
        assert collect_sorted_rows(df.select(*CUSTOMERS.columns)) == [
            ("007", name, country)
        ]


def test_single_line_records_preserve_quotes_padding_and_extra_columns(spark, tmp_path):
    lines = [
        '\N{BYTE ORDER MARK}"country",customer_id,name,"a.b"',
        'NA, 007 ,"Tesk, ""Bo"" \\",x',
        "",
        'SE,8,5" disk',
        '"",#9',
    ]
    (tmp_path / "customers.csv").write_bytes("\r\n".join(lines).encode())
    df = read_feed(spark, str(tmp_path), CUSTOMERS).drop("line_no")
    assert df.columns == ["country", "customer_id", "name", "a.b"]
    assert collect_sorted_rows(df) == [
        (None, "#9", None, None),
        ("NA", " 007 ", 'Tesk, "Bo" \\', "x"),
        ("SE", "8", '5" disk', None),
    ]


def write_orders_csv(data_dir, **overrides):
    lines = {f"o{n}": f"o{n},1,2025-1-1,5,USD" for n in range(1000)} | overrides
    (data_dir / "orders.csv").write_text(
        "\n".join([",".join(ORDERS.columns), *lines.values()])
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ('o9,1,"2025-1-1,5,JPY', "bad_quoting"),
        ("o9,1,2025-1-1,5,00,JPY", "too_many_fields"),
    ],
)
def test_malformed_line_fails_job_or_is_quarantined_individually(
    spark, tmp_path, line, reason
):
    data_dir = write_orders_csv(tmp_path, o9=line)
    with pytest.raises(
        SparkRuntimeException, match=rf"{reason}\) in .*orders.csv: {line}"
    ):
        read_feed(spark, data_dir, ORDERS).filter("currency = 'USD'").count()

    with settings(spark, TINY_SPLITS_CONF):
        orders_df = read_feed(
            spark, data_dir, ORDERS, CsvOptions(quarantine_dir=data_dir)
        )
        assert orders_df.rdd.getNumPartitions() > 10 and orders_df.count() == 999
    quarantine_df = spark.read.parquet(f"{data_dir}/damaged_orders")
    assert collect_sorted_rows(quarantine_df.drop("file_path")) == [(line, reason)]


def test_multiline_mode_rejects_unclosed_quotes(spark, tmp_path):
    multiline_options = CsvOptions(multi_line=("orders",))
    unclosed_line = 'o,1,2025-1-1,5,"USD'
    with pytest.raises(DamagedCsvError, match="orders.csv"):
        read_feed(
            spark,
            write_orders_csv(tmp_path, o9=unclosed_line),
            ORDERS,
            multiline_options,
        )
    data_dir = write_orders_csv(tmp_path, o9=unclosed_line, o900=unclosed_line)
    with pytest.raises(Py4JJavaError, match="Unescaped quote"):
        read_feed(spark, data_dir, ORDERS, multiline_options).collect()


def test_error_names_missing_feed_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="customers.csv"):
        read_feed(spark, str(tmp_path), CUSTOMERS)
    (tmp_path / "customers.csv").write_text("customer_id,nation\n1,SE\n")
    with pytest.raises(MissingColumnsError, match="name, country"):
        read_feed(spark, str(tmp_path), CUSTOMERS)


def test_line_numbers_are_correct_across_splits(spark, tmp_path):
    root = tmp_path / "in box"
    (root / "orders").mkdir(parents=True)
    lines = ["" if n % 7 == 0 else f"line é {n}" for n in range(300)]
    (root / "orders/a+b 100%.csv").write_bytes("\r\n".join(lines).encode())
    (root / "orders/packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    with settings(spark, TINY_SPLITS_CONF):
        actual = collect_sorted_rows(read_lines(spark, str(root)))
    paths = ("orders/a+b 100%.csv", "orders/packed.csv.gz")
    assert actual == [
        (path, n, line) for path in paths for n, line in enumerate(lines, start=1)
    ]


def test_each_record_is_either_loaded_or_quarantined(spark):
    contents = {
        "customers/1.csv": [
            "",
            'name,"customer_id",country',
            'A,1,""',
            "B",
            'C"c,3,SE',
            "D,4,SE,",
        ],
        "customers/2.csv": ["customer_id", "5"],
        "customers/3.csv": [""],
    }
    lines = [
        (path, n, text)
        for path, texts in contents.items()
        for n, text in enumerate(texts, 1)
    ]
    delivery = CsvDelivery(
        create_df(spark, "file_path string, line_no long, line_text string", lines)
    )
    assert collect_sorted_rows(delivery.validation()) == [
        ("customers/1.csv", True, "", 4, 2),
        ("customers/2.csv", False, "name,country", 1, 0),
        ("customers/3.csv", False, "customer_id,name,country", 0, 0),
    ]
    assert collect_sorted_rows(delivery.records(CUSTOMERS)) == [
        ("customers/1.csv", 3, "1", "A", None),
        ("customers/1.csv", 4, None, "B", None),
    ]
    assert collect_sorted_rows(delivery.set_aside()) == [
        ("customers/1.csv", 5, 'C"c,3,SE', "bad_quoting"),
        ("customers/1.csv", 6, "D,4,SE,", "too_many_fields"),
        ("customers/2.csv", 2, "5", "refused_file"),
    ]


def test_csv_round_trip_preserves_text_and_sort_order(spark_as_if_large, tmp_path):
    alphabet = ["a", ",", '"', "\\", "\n", "\r", " ", "#", "\0", "\x01", "🛒"]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    rows = sorted(
        [(text, text) for text in texts] + [("key", "x" * 50_000), ("null", None)]
    )
    input_df = create_df(spark_as_if_large, "key string, value string", rows[::-1])
    result_df = write_csv(input_df, str(tmp_path), ["key"])

    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert collect_sorted_rows(with_record_position(result_df)) == [
        (*row, n) for n, row in enumerate(rows, 1)
    ]
    assert csv_records(tmp_path) == [
        {"key": key, "value": value or ""} for key, value in rows
    ]


def test_money_is_written_exactly_in_plain_notation(spark, tmp_path):
    values = ["-1200.00", "0.00", "0.0000000001", "13.005"]
    write_csv(
        create_df(spark, f"usd {USD}", [(value,) for value in values]),
        str(tmp_path),
        ["usd"],
    )
    assert [record["usd"] for record in csv_records(tmp_path)] == values
