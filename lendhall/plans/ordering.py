"""Ordered id assignment and running aggregates, without moving a whole group into one task.

Both range-partition the sorted rows, compute within each partition, and carry one summary per
partition forward to the later ones. Partition boundaries are sampled, so gaps in the sort key and
skewed groups do not unbalance the partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from lendhall.plans.joins import lookup_join
from lendhall.plans.scratch import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding partition id ``_slice`` and position ``_place``.

    ``_place`` is consecutive within a partition. The result is materialized because re-evaluating
    it would sample different partition boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def assign_ids(
    df: DataFrame,
    id_column: str,
    counter: Column,
    last_ids: Mapping[str, int],
    order_by: Sequence[Column | str] = ("seq",),
) -> tuple[DataFrame, dict[str, int]]:
    """Assign consecutive ids that depend only on the sort order of the rows.

    Args:
        counter: The key in ``last_ids`` of the counter that issues the row's id, or null for no id.
        last_ids: The last id issued by each counter.
        order_by: A sort order with no ties among the rows of one counter.

    Returns:
        The materialized rows with ``id_column`` added, and each counter's new last id.
    """
    partitioned = _range_partition(
        df.withColumn("_counter", counter), ["_counter", *order_by]
    )
    # The counter is the leading sort key, so this collects fewer rows than partitions + counters.
    partition_stats = (
        partitioned.filter(isnotnull("_counter"))
        .groupBy("_counter", "_slice")
        .agg(F.min("_place"), count("*"))
        .collect()
    )
    num_partitions = max((row["_slice"] for row in partition_stats), default=0) + 1
    new_last_ids = dict(last_ids)
    offsets = {name: [0] * num_partitions for name in new_last_ids}
    for name, partition_id, first_position, row_count in sorted(partition_stats):
        offsets[name][partition_id] = new_last_ids[name] + 1 - first_position
        new_last_ids[name] += row_count

    offset = lit(None)
    for name, partition_offsets in offsets.items():
        offset = when(
            col("_counter") == name, get(lit(partition_offsets), "_slice")
        ).otherwise(offset)
    with_ids = partitioned.withColumn(id_column, col("_place") + offset)
    return with_ids.drop("_counter", "_slice", "_place"), new_last_ids


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name``: the running aggregate of ``value`` per group, including the current row.

    ``agg_fn`` must be ``F.sum``, ``F.min`` or ``F.max``. Group keys must not be null.
    """
    return with_running_aggregates(df, {name: value}, agg_fn, group_by, order_by)


def with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Compute ``with_running_aggregate`` for several named values with a single sort."""
    merge_fn = {F.sum: _null_safe_add, F.min: least, F.max: greatest}[agg_fn]
    value_cols = {f"_value_{name}": value for name, value in values.items()}
    carry_cols = [f"_carried_{name}" for name in values]
    partitioned = _range_partition(df.withColumns(value_cols), [*group_by, *order_by])
    partition_keys = [*group_by, "_slice"]

    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned.groupBy(partition_keys)
        .agg(*(agg_fn(value).alias(value) for value in value_cols))
        .select(
            *partition_keys,
            *(agg_fn(value).over(preceding_partitions) for value in value_cols),
        )
        .toDF(*partition_keys, *carry_cols)
        .dropna("all", subset=carry_cols)
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = partitioned.withColumns(
        {value: agg_fn(value).over(running_window) for value in value_cols}
    )
    totals = (
        merge_fn(col(value), col(carry)) for value, carry in zip(value_cols, carry_cols)
    )
    return (
        lookup_join(partial_df, carry_df, partition_keys)
        .withColumns(dict(zip(values, totals)))
        .drop("_slice", "_place", *value_cols, *carry_cols)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def split_by_seq(requests: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into consecutive ``seq`` ranges of roughly equal size."""
    if num_batches < 1:
        raise ValueError("at least one batch is needed")
    if num_batches == 1:
        return [requests]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = requests.agg(percentile_approx("seq", quantiles, 1000)).first()[0]
    if not bounds:
        return [requests]
    seq = col("seq")
    inner_ranges = [
        (seq > low) & (seq <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [
        requests.filter(predicate)
        for predicate in (seq <= bounds[0], *inner_ranges, seq > bounds[-1])
    ]
