"""Session settings for running the reports at scale.

The jobs never change session settings themselves; a deployment builds its
session with these values (or its own). They size shuffles so a task holds a
bounded amount of data whatever the input volume, and leave the final choice to
adaptive execution, which coalesces small partitions, splits skewed join
partitions and converts joins to broadcasts when a side proves small.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per input split.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def cluster_settings(input_bytes: int, executors: int, cores_per_executor: int,
                     target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for a daily run over ``input_bytes`` of landed extracts.

    Shuffle partitions: enough for ``target_partition_bytes`` per partition of
    the largest shuffle (at most the input size), and at least two waves of
    tasks over all cores. Adaptive execution then merges the partitions that
    turn out small.
    """
    cores = max(1, executors * cores_per_executor)
    by_size = math.ceil(input_bytes / target_partition_bytes)
    partitions = max(2 * cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(builder, settings: dict[str, str]):
    """Apply settings to a ``SparkSession.Builder``."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
