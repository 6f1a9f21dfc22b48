"""Intermediate tables, stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the checkpoint folder that is deleted on application exit."""
    folder = files.join(
        get_checkpoint_folder(spark), f"tillbook-{label}-{uuid.uuid4().hex}"
    )
    files.create_temporary_folder(spark, folder)
    return folder


def save_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the folder with the rows as Parquet, and return the data read back from it."""
    rows.write.parquet(folder, "overwrite", list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rows once into a temporary Parquet table, truncating their lineage.

    Unlike a checkpoint, a Parquet table supports column pruning downstream and gives the
    optimizer accurate size statistics.
    """
    return save_table(
        rows, create_scratch_folder(rows.sparkSession, label), partition_by
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within a `with` block. Lineage is preserved, so lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
