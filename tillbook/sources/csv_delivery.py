"""Read a folder of CSV exports that may have differing headers and malformed records.

Spark's CSV reader applies one header to all files and silently repairs malformed records. This
module reads the folder as a DataFrame of lines instead: each file's header is found by aggregation
and joined to its lines, so files of any size are split across tasks and every record keeps its
file path and line number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import with_pushdown_barrier
from tillbook.functions.csv_fields import split_fields, unquote
from tillbook.operators.joins import lookup_join
from tillbook.sources import files
from tillbook.sources.feeds import FEEDS, Feed
from tillbook.sources.scratch import materialize

_VALUE_COLUMNS = [
    f"value_{index}" for index in range(max(len(feed.columns) for feed in FEEDS))
]


class CsvDelivery:
    """CSV files under `customers/`, `orders/` and `payments/`; paths that sort later are newer.

    Empty lines are skipped, the first non-empty line is the header, and each subsequent line is
    one record. A file is accepted if its header has the columns that its feed requires. A record
    is malformed if it has invalid quoting or more fields than the header.
    """

    def __init__(self, lines_df: DataFrame):
        """Wrap a DataFrame with one row per physical line: `file_path`, `line_no`, `line_text`."""
        self.lines = lines_df.select("file_path", "line_no", "line_text")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> CsvDelivery:
        """Create a delivery from a folder of UTF-8 files."""
        return cls(read_lines(spark, folder))

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: `header_line_no`, `header` columns and `missing` required columns."""
        line_text = F.col("line_text")
        first_line = F.min(F.when(line_text != "", F.struct("line_no", line_text)))
        without_bom = F.regexp_replace("first.line_text", r"\A\x{FEFF}", "")
        column_names = F.coalesce(
            F.transform(split_fields(without_bom), unquote), F.array()
        )
        required_columns = F.coalesce(
            *(
                F.when(_belongs_to_feed(feed), F.lit(list(feed.columns)))
                for feed in FEEDS
            ),
            F.array(),
        )
        headers_df = (
            self.lines.groupBy("file_path")
            .agg(first_line.alias("first"))
            .withColumns(
                {"header_line_no": F.col("first.line_no"), "header": column_names}
            )
            .withColumn("missing", F.array_except(required_columns, "header"))
            .drop("first")
        )
        # Materialize for size statistics, so small header tables join without shuffling the lines.
        return materialize(headers_df, "csv-headers")

    def validation(self) -> DataFrame:
        """Return each file's acceptance status, missing columns, and total and malformed counts."""
        counts_df = (
            self._checked_records(self.lines, self.headers)
            .groupBy("file_path")
            .agg(
                F.count("*").alias("records"),
                F.count_if("malformed").alias("malformed"),
            )
        )
        return self.headers.join(counts_df, "file_path", "left").select(
            "file_path",
            _is_accepted().alias("accepted"),
            F.array_join("missing", ",").alias("missing_columns"),
            F.coalesce("records", F.lit(0)).alias("record_count"),
            F.coalesce("malformed", F.lit(0)).alias("malformed_count"),
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected records with their file path, line number, text and `reason`."""
        return (
            self._checked_records(
                self.lines, self.headers, _is_accepted().alias("accepted")
            )
            .select("file_path", "line_no", "line_text", _reject_reason())
            .filter(F.col("reason").isNotNull())
        )

    def records(self, feed: Feed, optional: Sequence[str] = ()) -> DataFrame:
        """Return well-formed records from a feed's accepted files, with `file_path` and `line_no`.

        Fields are mapped using each file's own header and remain strings; empty or missing fields
        become null. `optional` lists additional columns to read from the files that have them.
        """
        columns = [*feed.columns, *optional]
        records_df = self._checked_records(
            self.lines.filter(_belongs_to_feed(feed)),
            self.headers.filter(_is_accepted()),
            _header_indexes(columns).alias("indexes"),
        )
        values = (
            unquote(F.get("fields", F.col("indexes")[index])).alias(name)
            for index, name in enumerate(columns)
        )
        # Block predicate pushdown, as in `with_pushdown_barrier`. Inlining the unquoting into the
        # cleaning filters would make the generated method too large for the JVM to compile.
        record = F.inline(F.array(F.struct(*values)))
        return records_df.filter(~F.col("malformed")).select(
            "file_path", "line_no", record
        )

    def read_feed(self, feed: Feed) -> DataFrame:
        """Read a feed in the schema `Books` expects; `line_no` orders records across all files."""
        return _select_feed_columns(self.records(feed), feed)

    def load(self) -> tuple[dict[Feed, DataFrame], DataFrame]:
        """Return every feed's `read_feed` result and the rejected records, parsing each line once.

        The records are materialized in the checkpoint folder and partitioned by feed, so
        downstream steps read only the partition they need.
        """
        records_df, feed_dfs = self._stored_records, {}
        for feed in FEEDS:
            feed_df = records_df.filter(F.col("part") == feed.name)
            feed_dfs[feed] = _select_feed_columns(
                feed_df.withColumnsRenamed(dict(zip(_VALUE_COLUMNS, feed.columns))),
                feed,
            )
        return feed_dfs, records_df.filter(F.col("part") == "set_aside").drop(
            "part", *_VALUE_COLUMNS
        )

    def losses(self) -> DataFrame:
        """Summarize the records `load` reads and rejects per `feed`, including feeds with no files.

        The columns are `accepted_files`, `record_count`, `lost_count`, `first_lost_file` and
        `first_lost_line`. The last two locate the first rejected record in path order.
        """
        is_rejected = F.col("reason").isNotNull()
        file_stats_df = self._stored_records.groupBy("file_path").agg(
            F.count("*").alias("records"),
            F.count_if(is_rejected).alias("lost"),
            F.min(F.when(is_rejected, F.col("line_no"))).alias("first_lost"),
        )
        feeds = F.explode(F.lit([feed.name for feed in FEEDS])).alias("feed")
        file_with_rejects = F.when(F.col("lost") > 0, F.col("file_path"))
        return (
            self.headers.join(file_stats_df, "file_path", "left")
            .withColumn("feed", _feed_name())
            .dropna(subset="feed")
            .unionByName(
                self.lines.sparkSession.range(1).select(feeds), allowMissingColumns=True
            )
            .groupBy("feed")
            .agg(
                F.count_if(_is_accepted()).alias("accepted_files"),
                F.coalesce(F.sum("records"), F.lit(0)).alias("record_count"),
                F.coalesce(F.sum("lost"), F.lit(0)).alias("lost_count"),
                F.min(file_with_rejects).alias("first_lost_file"),
                F.min_by("first_lost", file_with_rejects).alias("first_lost_line"),
            )
        )

    @cached_property
    def _stored_records(self) -> DataFrame:
        indexes = F.coalesce(
            *(
                F.when(_belongs_to_feed(feed), _header_indexes(feed.columns))
                for feed in FEEDS
            )
        )
        is_accepted = _is_accepted().alias("accepted")
        file_columns = _feed_name().alias("feed"), indexes.alias("indexes"), is_accepted
        parsed_df = self._checked_records(
            self.lines, self.headers, *file_columns
        ).select("*", _reject_reason())

        is_valid = F.col("reason").isNull()
        fields = (
            F.get("fields", F.get("indexes", index))
            for index in range(len(_VALUE_COLUMNS))
        )
        records_df = parsed_df.select(
            "file_path",
            "line_no",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            "reason",
            *(
                F.when(is_valid, unquote(field)).alias(name)
                for field, name in zip(fields, _VALUE_COLUMNS)
            ),
            F.when(is_valid, F.col("feed")).otherwise("set_aside").alias("part"),
        )
        return materialize(records_df, "csv-records", partition_by=["part"])

    @staticmethod
    def _checked_records(
        lines_df: DataFrame, headers_df: DataFrame, *file_columns: Column
    ) -> DataFrame:
        file_metadata_df = headers_df.select(
            "file_path",
            "header_line_no",
            F.size("header").alias("width"),
            *file_columns,
        )
        fields = F.col("fields")
        return (
            lookup_join(lines_df, file_metadata_df, "file_path")
            .filter(
                (F.col("line_no") > F.col("header_line_no"))
                & (F.col("line_text") != "")
            )
            .withColumn("fields", with_pushdown_barrier(split_fields("line_text")))
            .withColumn(
                "malformed", fields.isNull() | (F.size(fields) > F.col("width"))
            )
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under a folder as relative `file_path`, 1-based `line_no` and `line_text`.

    Lines get consecutive IDs within each file block that a task reads. Offsetting them by the line
    counts of the file's preceding blocks gives line numbers without sorting or shuffling the lines.
    """
    block_keys = ["file_uri", "block_start"]
    lines_df = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_uri"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        ),
        "csv-lines",
    )
    file_window = Window.partitionBy("file_uri").orderBy("block_start")
    preceding_blocks_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_line_count = F.coalesce(
        F.sum("lines").over(preceding_blocks_window), F.lit(0)
    )
    encoded_path = F.regexp_replace("file_uri", r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root = files.absolute_path(spark, folder).rstrip("/") + "/"
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(
            *block_keys,
            F.substr(path, F.lit(len(root) + 1)).alias("file_path"),
            (preceding_line_count + 1 - F.col("first_serial")).alias("shift"),
        )
    )
    return lookup_join(
        lines_df, materialize(offsets_df, "csv-blocks"), block_keys
    ).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _select_feed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    order_columns = (
        [F.struct("file_path", "line_no").alias("line_no")] if feed.ordered else []
    )
    return df.select(*order_columns, *feed.columns)


def _header_indexes(columns: Sequence[str]) -> Column:
    return F.array(
        *((F.array_position("header", name) - 1).cast("int") for name in columns)
    )


def _reject_reason() -> Column:
    return (
        F.when(F.col("fields").isNull(), "bad_quoting")
        .when(F.col("malformed"), "too_many_fields")
        .when(~F.col("accepted"), "refused_file")
        .alias("reason")
    )


def _belongs_to_feed(feed: Feed) -> Column:
    return F.col("file_path").startswith(f"{feed.name}/")


def _feed_name() -> Column:
    return F.coalesce(*(F.when(_belongs_to_feed(feed), feed.name) for feed in FEEDS))


def _is_accepted() -> Column:
    return F.size("missing") == 0
