"""Tables loaded incrementally by upserting feed batches without reprocessing earlier ones."""

import warnings
from abc import ABC, abstractmethod
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import USD, sum_usd
from tillbook.operators import cleaning
from tillbook.operators.dedup import keep_latest_per_key
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources import files
from tillbook.sources.stored import UpsertTable

_ARRIVAL_BATCH_PREFIX = "received-through-"
_BATCH_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class _Watermark(NamedTuple):
    """Load progress: the inclusive arrival cutoff (`through`) and cumulative row count (`rows`)."""

    through: datetime
    rows: int

    @property
    def name(self) -> str:
        return f"{_ARRIVAL_BATCH_PREFIX}{self.through.strftime(_BATCH_TIMESTAMP_FORMAT)}-{self.rows}"


class IncrementalTable(ABC):
    """A keyed table whose final contents are independent of batch boundaries."""

    def __init__(self, table: UpsertTable):
        self.table = table

    @abstractmethod
    def _contributions(self, raw_df: DataFrame) -> DataFrame:
        """Map each qualifying raw row to one row in the table's schema."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows in the table's schema to one row per key."""

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.table.read()

    def merge(self, batch_name: str, raw_df: DataFrame) -> bool:
        """Upsert raw rows and return True, or return False if the batch was already merged."""
        return self.table.merge(
            batch_name, self._combine(self._contributions(raw_df)), self._combine
        )

    def catch_up(self, raw_df: DataFrame, num_batches: int = 3) -> None:
        """Merge new feed rows in batches covering equal `received_at` intervals.

        Each batch name encodes its watermark and cumulative row count, so an interrupted run can
        resume. Rows at the watermark are saved alongside the table because more may arrive with
        the same timestamp. If the feed has changed before the watermark, the stored rows are no
        longer reliable and the table is rebuilt with a warning.
        """
        received_at = F.col("received_at")
        watermark = self._last_mark()
        pending, processed_count = raw_df, 0
        if watermark:
            boundary_rows = self.table.spark.read.schema(raw_df.schema).parquet(
                self._edge_folder(watermark)
            )
            new_boundary_rows = raw_df.filter(
                received_at == timestamp_ntz_literal(watermark.through)
            ).exceptAll(boundary_rows)
            pending = raw_df.filter(
                received_at > timestamp_ntz_literal(watermark.through)
            ).union(new_boundary_rows)
            processed_count = watermark.rows
        min_ts, max_ts, pending_count = pending.agg(
            F.min(received_at), F.max(received_at), F.count("*")
        ).first()
        if watermark and processed_count + pending_count != (
            total_count := raw_df.count()
        ):
            warnings.warn(
                f"rows before {watermark.through} have changed; rebuilding",
                stacklevel=2,
            )
            latest_ts = raw_df.agg(F.max(received_at)).first()[0] or watermark.through
            batch_name = self._prepare(_Watermark(latest_ts, total_count), raw_df)
            self.table.replace(batch_name, self._combine(self._contributions(raw_df)))
        elif pending_count:
            cutoffs = sorted(
                {
                    max_ts - (max_ts - min_ts) * step / num_batches
                    for step in range(num_batches)
                }
            )
            cumulative_counts = pending.agg(
                *(
                    F.count_if(received_at <= timestamp_ntz_literal(cutoff))
                    for cutoff in cutoffs
                )
            ).first()
            for cutoff, row_count in zip(cutoffs, cumulative_counts):
                batch_name = self._prepare(
                    _Watermark(cutoff, processed_count + row_count), raw_df
                )
                self.merge(
                    batch_name,
                    pending.filter(received_at <= timestamp_ntz_literal(cutoff)),
                )
                pending = raw_df.filter(received_at > timestamp_ntz_literal(cutoff))

    def _prepare(self, watermark: _Watermark, raw_df: DataFrame) -> str:
        """Save the rows at the watermark timestamp and return the batch name."""
        boundary_rows = raw_df.filter(
            F.col("received_at") == timestamp_ntz_literal(watermark.through)
        )
        boundary_rows.write.parquet(self._edge_folder(watermark), mode="overwrite")
        return watermark.name

    def _edge_folder(self, watermark: _Watermark) -> str:
        return files.join(self.table.folder, "edges", watermark.name)

    def _last_mark(self) -> _Watermark | None:
        names = [
            name
            for name in self.table.batches()
            if name.startswith(_ARRIVAL_BATCH_PREFIX)
        ]
        if not names:
            return None
        timestamp, row_count = names[-1].removeprefix(_ARRIVAL_BATCH_PREFIX).split("-")
        return _Watermark(
            datetime.strptime(timestamp, _BATCH_TIMESTAMP_FORMAT), int(row_count)
        )


class CustomerMaster(IncrementalTable):
    """Stores the latest valid record (by `line_no`) and version count for each customer."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "customer_id string, name string, country string, line_no long, versions long"
        super().__init__(UpsertTable(spark, folder, schema, ["customer_id"]))

    def _contributions(self, raw_df: DataFrame) -> DataFrame:
        records = cleaning.get_valid_customer_records(raw_df).withColumn(
            "versions", F.lit(1)
        )
        return records.select(*self.table.columns)

    def _combine(self, df: DataFrame) -> DataFrame:
        return keep_latest_per_key(
            df, ["customer_id"], "line_no", versions=F.sum("versions")
        )


class PaidTotals(IncrementalTable):
    """Stores the total paid in USD, payment count and latest payment arrival time per order."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES):
        schema = f"order_id string, total_paid_usd {USD}, payment_count long, last_paid_at timestamp_ntz"
        super().__init__(UpsertTable(spark, folder, schema, ["order_id"]))
        self.rules = rules

    def _contributions(self, raw_df: DataFrame) -> DataFrame:
        payments = cleaning.counted_payments(raw_df, self.rules)
        return payments.select(
            "order_id", "paid_amount_usd", F.lit(1), "received_at"
        ).toDF(*self.table.columns)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            sum_usd("total_paid_usd").alias("total_paid_usd"),
            F.sum("payment_count").alias("payment_count"),
            F.max("last_paid_at").alias("last_paid_at"),
        )
