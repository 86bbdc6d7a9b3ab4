"""Session settings the jobs are designed for on a large cluster.

The jobs leave physical choices to Spark: adaptive execution picks broadcasts
from measured sizes, coalesces small shuffle partitions and splits skewed
ones.  These settings switch that on and size the initial shuffle from the
input, so a partition stays well inside executor memory at any scale.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

GIB = 1 << 30
MIB = 1 << 20


def cluster_settings(input_bytes: int | None = None, bytes_per_shuffle_partition: int = GIB,
                     min_partitions: int = 200) -> dict[str, str]:
    """Spark settings for the rental jobs.

    ``input_bytes`` (the rental table's size on storage, if known) sets the
    initial number of shuffle partitions to one per ``bytes_per_shuffle_partition``
    of input, and at least ``min_partitions``.  Map-side combining
    shrinks most shuffles well below the input, and adaptive execution then
    merges partitions up to the advisory size.
    """
    partitions = min_partitions
    if input_bytes:
        partitions = max(min_partitions, -(-input_bytes // bytes_per_shuffle_partition))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MIB),
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (distinct rentals per film) grows with the history.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Set the runtime-changeable ``settings`` on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark
