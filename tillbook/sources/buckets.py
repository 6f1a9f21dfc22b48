"""Bucketed Parquet folders that can be joined on their bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each folder is registered as an external
table just long enough to write it or plan a scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources import files
from tillbook.sources.scratch import create_scratch_folder


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a table or streaming state, where it cannot change later.

    Uses `spark.sql.shuffle.partitions` if explicitly set, otherwise one partition per core. A
    cluster may scale up later, so there the fallback is at least Spark's default.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    is_local = spark.sparkContext.master.startswith("local")
    return cores if is_local else max(cores, int(spark.conf.get(conf_key)))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hash-partitioned and sorted by `columns`."""

    columns: tuple[str, ...]
    count: int

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition rows so that each partition maps to one bucket."""
        return rows.repartition(self.count, *self.columns)

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket ids that the rows' keys hash to."""
        bucket_ids = rows.select(F.pmod(F.hash(*self.columns), self.count)).distinct()
        return [bucket_id for (bucket_id,) in bucket_ids.collect()]

    def write(self, rows: DataFrame, folder: str) -> None:
        """Overwrite the folder with one file per non-empty bucket."""
        writer = (
            self.align(rows)
            .write.bucketBy(self.count, *self.columns)
            .sortBy(*self.columns)
        )
        location = files.qualify_path(rows.sparkSession, folder)
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", "overwrite", path=location)

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        """Read a bucketed folder, optionally pruning to the files for `bucket_ids`."""
        columns = ", ".join(f"`{name}`" for name in self.columns)
        location = (
            files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.count} BUCKETS "
                f"LOCATION '{location}'"
            )
            rows = spark.table(table_name)
        if bucket_ids is None:
            return rows
        bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
        return rows.filter(bucket_id.isin(bucket_ids))


class StaticBucketedTable:
    """A write-once table bucketed by `key` for repeated joins, kept until the application ends."""

    def __init__(self, rows: DataFrame, key: str, label: str):
        spark = rows.sparkSession
        self.buckets = BucketSpec((key,), get_fixed_partition_count(spark))
        folder = files.join(create_scratch_folder(spark, label), "rows")
        self.buckets.write(rows, folder)
        self.rows = self.buckets.read(spark, folder, rows.schema)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
