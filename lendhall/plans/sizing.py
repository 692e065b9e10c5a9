"""Scale a stage's task count with its input size to keep per-task memory constant.

Adaptive execution sizes tasks by compressed bytes. Narrow rows take many times that much memory in
a sort or hash table, and a join may output far more rows than it reads.
"""

import math

from pyspark.sql import DataFrame

# Above this many tasks, shuffle blocks become so small that spilling is cheaper.
MAX_TASKS = 2**15


def exceeds_cores(df: DataFrame, num_tasks: int) -> bool:
    """Return whether ``num_tasks`` exceeds the one task per core that adaptive execution keeps."""
    return num_tasks > df.sparkSession.sparkContext.defaultParallelism


def repartition_by_keys(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``num_tasks`` partitions, capped at ``MAX_TASKS``.

    If ``num_tasks`` does not exceed the default parallelism, Spark chooses the partition count.
    """
    if exceeds_cores(df, num_tasks):
        return df.repartition(min(num_tasks, MAX_TASKS), *keys)
    return df.repartition(*keys)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the total size of the source tables that ``df`` reads.

    Each task gets one eighth of the advisory partition size. Tables of unknown size are ignored.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    spark = df.sparkSession
    unknown_size = spark._jconf.defaultSizeInBytes()
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_task = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
        / 8
    )
    return math.ceil(
        sum(size for size in sizes if size < unknown_size) / bytes_per_task
    )
