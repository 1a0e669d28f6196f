"""State store configuration. Spark pins these settings when a query first starts."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# State grows with the data, so keep it on disk with zstd compression and changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}
ROWS_PER_PARTITION = 250_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_query_start_lock = Lock()


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, capped based on the row and core counts.

    Every state partition writes files in every batch, and adaptive execution cannot coalesce them.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_PARTITION
    )
    return min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions)


@contextmanager
def state_settings(spark: SparkSession, n_partitions: int | None) -> Iterator[None]:
    """Temporarily configure the state store for queries started within the context.

    State store options already set on the session take precedence.
    """
    with _query_start_lock:
        original_conf = {
            key: spark.conf.get(key, None)
            for key in (*ROCKSDB_STATE_CONFIG, _SHUFFLE_PARTITIONS_KEY)
        }
        overrides = {
            key: value
            for key, value in ROCKSDB_STATE_CONFIG.items()
            if original_conf[key] is None
        }
        if n_partitions:
            overrides[_SHUFFLE_PARTITIONS_KEY] = str(n_partitions)
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
