"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from lendhall.plans.scratch import materialize
from lendhall.plans.sizing import (
    repartition_by_keys,
    exceeds_cores,
    estimate_task_count,
)

# Target number of left rows per tile (salt bucket) in a tiled join.
TILE_ROWS = 500
# Adaptive execution would coalesce a shuffle of this size into a single task anyway.
TINY_BYTES = 2**20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` in a way that lets Spark split the hot keys of ``rows``.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive execution splits a
    skewed partition across tasks, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join loses this optimization when
    ``lookup_df`` is aggregated by the join key or the result is grouped by it. The keys are
    therefore compared through an identity expression, whose partitioning no adjacent operator
    shares.

    Two lookups on the same key would share one shuffle, so combine their lookup tables first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_entry_{key}" for key in keys}
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    if how in ("inner", "left_semi"):
        rows = rows.filter(keys_not_null)
    join_condition = [
        _identity_expr(key) == _identity_expr(alias)
        for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        lookup_df.filter(keys_not_null).withColumnsRenamed(key_aliases),
        join_condition,
        how,
    )
    return joined.drop(*key_aliases.values())


def _identity_expr(name: str) -> Column:
    return expr(f"greatest(`{name}`, `{name}`)")


def mark(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key is in the distinct ``keys``."""
    joined = lookup_join(rows, keys.withColumn(flag_col, lit(True)), keys.columns)
    return joined.withColumn(flag_col, isnotnull(flag_col))


def find_orphan_keys(rows: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Materialize the distinct non-null foreign keys of ``rows`` missing from ``parent_keys``.

    Orphan keys are usually few enough to broadcast. Filtering against them shuffles only the
    foreign keys of a large table, whereas joining to ``parent_keys`` would shuffle its full rows.
    """
    foreign_keys = rows.select(parent_keys.columns).dropna().distinct()
    return materialize(foreign_keys.join(parent_keys, parent_keys.columns, "left_anti"))


def filter_by_parent_keys(rows: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Keep rows whose foreign key is in ``parent_keys``. Optimized for when most rows match."""
    if fits_broadcast(parent_keys):
        return lookup_join(rows, parent_keys, parent_keys.columns, "left_semi")
    return lookup_join(
        rows.dropna(subset=parent_keys.columns),
        find_orphan_keys(rows, parent_keys),
        parent_keys.columns,
        "left_anti",
    )


def keyed_join(
    table: DataFrame, rows: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join ``table`` to ``rows`` on the table's key, bounding the amount of data per task."""
    num_tasks = estimate_task_count(table)
    if exceeds_cores(table, num_tasks) and not fits_broadcast(rows):
        # Spark shuffles the table to match, and does not coalesce an explicit partition count.
        rows = repartition_by_keys(rows, num_tasks, *key)
    return table.join(rows, list(key), how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    num_tasks: int = 1,
    is_saved: bool = False,
) -> DataFrame:
    """Run a salted many-to-many inner join, spreading each key over as many tasks as it needs.

    Adaptive execution only sees a join's input size, but the cost here depends on its output size.
    The left rows of a hot key are hashed into tiles (salt buckets), and its right rows are
    replicated to every tile.

    Args:
        num_tasks: Number of tasks the output needs, if known.
        is_saved: Whether ``left`` is cheap to re-read. If so, its hot keys are materialized first,
            so they can be broadcast before either side is shuffled for the lookup.
    """
    tile_counts = left.groupBy(*on).agg(ceil(count("*") / TILE_ROWS).alias("_tiles"))
    hot_keys = tile_counts.filter(col("_tiles") > 1)
    if is_saved:
        hot_keys = materialize(hot_keys)
    num_tiles = coalesce("_tiles", lit(1))
    join_keys = [*on, "_tiles"]
    salted = lookup_join(left, hot_keys, on).withColumn(
        "_tiles", pmod(xxhash64(*left.columns), num_tiles)
    )
    tile_ids = explode(sequence(lit(0), num_tiles - 1))
    replicated = lookup_join(right, hot_keys, on).withColumn("_tiles", tile_ids)
    if exceeds_cores(left, num_tasks):
        salted = repartition_by_keys(salted, num_tasks, *join_keys)
        replicated = repartition_by_keys(replicated, num_tasks, *join_keys)
    return salted.join(replicated.hint("merge"), join_keys).drop("_tiles")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, broadcasting ``right`` if it fits and salting otherwise."""
    if fits_broadcast(right):
        return left.join(right.hint("broadcast"), list(on))
    return tiled_join(materialize(left), right, on, is_saved=True)


def value_ranges(rows: DataFrame, value: Column) -> list[tuple[int, int]]:
    """Return at most 35 sorted ranges that together cover the integer ``value`` of every row.

    Values are bucketed by the order of magnitude of their distance from the median, so a single
    old outlier does not widen the range of the recent values.
    """
    values = coalesce_if_tiny(rows.select(value.alias("value")).dropna())
    median = values.agg(percentile_approx("value", 0.5, 100)).scalar()
    distances = values.withColumn("distance", col("value").cast("double") - median)
    buckets = distances.groupBy(
        expr("signum(distance) * ceil(log2(abs(distance) + 1) / 4)")
    )
    return sorted(
        row[1:] for row in buckets.agg(F.min("value"), F.max("value")).collect()
    )


def in_ranges(on: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate that ``on`` is in any of ``ranges``, enabling file and page skipping."""
    predicates = [f"{on} BETWEEN {low}L AND {high}L" for low, high in sorted(ranges)]
    return expr(" OR ".join(predicates) or "false")


def filter_by_request_keys(table: DataFrame, requests: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``requests``.

    The keys of a small batch are broadcast, so a large table is scanned but not shuffled. Because
    it is written as a filter, the predicate is also pushed below any joins in the ``table`` plan.
    """
    return table.filter(is_requested(requests, on))


def is_requested(requests: DataFrame, on: str) -> Column:
    """Build the IN-subquery predicate used by ``filter_by_request_keys``."""
    keys = requests.select(on).dropna()
    if not fits_broadcast(keys):
        keys = keys.distinct()
    return isnotnull(on) & _identity_expr(on).isin(keys.select(_identity_expr(on)))


def prefilter_by_keys(table: DataFrame, requests: DataFrame, *on: str) -> DataFrame:
    """Filter ``table`` to rows matching ``requests`` on any key in ``on``, when worthwhile.

    An outer join cannot broadcast its outer side, so even a small batch would shuffle all of a
    large table. If the table is small or the batch is also large, filtering would only add a step,
    so the table is returned unchanged.
    """
    if fits_broadcast(table) or not fits_broadcast(requests.select(*on)):
        return table
    return table.filter(reduce(or_, (is_requested(requests, key) for key in on)))


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one partition if it is tiny; otherwise return it unchanged.

    A single partition can be grouped by any key without a shuffle, which saves one Spark job per
    aggregation in a micro-batch.
    """
    return rows.coalesce(1) if is_tiny(rows) else rows


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within ``TINY_BYTES``."""
    return estimated_bytes(rows) <= TINY_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
