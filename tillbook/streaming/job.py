"""Base class for streaming jobs, providing checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.rules import STANDARD_RULES, Rules
from tillbook.sources import files
from tillbook.sources.feeds import Feed
from tillbook.sources.stored import AppendTable, UpsertTable
from tillbook.streaming.settings import stream_defaults


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and output tables in one folder.

    Starting a job on the folder of an earlier run resumes from that run's checkpoint.
    """

    # The raw feeds that `start` and `run` take as streams, in argument order.
    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. Aggregations emit only the groups that a batch updates."""

    @abstractmethod
    def store(self, batch: str, batch_df: DataFrame) -> bool:
        """Write one micro-batch to the output tables; return False if it was already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`; if unset, stop at the end of input."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with stream_defaults(self.spark):
            return (
                self.transform(*streams)
                .writeStream.outputMode("update")
                .option("checkpointLocation", files.join(self.folder, "checkpoint"))
                .trigger(**trigger)
                .foreachBatch(self._on_batch)
                .start()
            )

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(str(batch_id), batch_df):
            # The previous run stopped between committing this batch and checkpointing it. Spark
            # saves aggregation state only when the output is consumed, so write to the noop sink.
            batch_df.write.format("noop").mode("overwrite").save()

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, files.join(self.folder, name), schema)

    def _keyed_table(
        self, name: str, schema: str, *key: str, found_by: Sequence[str] = ()
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, files.join(self.folder, name), schema, key, found_by=found_by
        )
