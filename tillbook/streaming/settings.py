"""Default session settings that a streaming query captures on first start and keeps permanently."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from tillbook.sources.buckets import get_fixed_partition_count

# State never expires and can outgrow the heap, so keep it on disk in RocksDB with changelog
# checkpointing. Row count tracking is disabled because it adds a read to every write.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = Lock()


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys not set on the session."""
    with _SETTINGS_LOCK:
        defaults = {
            **ROCKSDB_STATE_SETTINGS,
            _SHUFFLE_PARTITIONS_CONF: str(get_fixed_partition_count(spark)),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
