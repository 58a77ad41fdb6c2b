"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.sources.scratch import materialize

# Below the per-task minimum, task overhead outweighs the gain from parallelism. At or above the
# per-core threshold, a scan already has enough tasks.
_MIN_BYTES_PER_TASK = 256 * 1024
_SUFFICIENT_BYTES_PER_CORE = 32 * 1024 * 1024


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive work if its files are too small to use all cores.

    Spark sizes scan tasks by bytes, but a few megabytes of compressed text can hold many lines
    to decode. Large inputs already have enough tasks and are not shuffled.
    """
    size_bytes = estimate_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SUFFICIENT_BYTES_PER_CORE
        else df
    )


def with_accurate_size(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it is already broadcastable.

    The optimizer estimates an aggregate to be as large as its input. Materializing it shows
    whether it can be broadcast before the other side of a join is shuffled unnecessarily.
    """
    return df if is_broadcastable(df) else materialize(df)


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``, before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_state_partition_count(df: DataFrame) -> int:
    """Estimate the state store partitions needed to stream ``df``. Spark never merges idle ones."""
    return min(
        get_shuffle_partition_count(df), 1 + estimate_bytes(df) // _MIN_BYTES_PER_TASK
    )
