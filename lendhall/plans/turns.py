"""Resolve claims on a resource in first-come, first-served order.

A claim on a free resource holds it until a given sequence number and blocks the claims in between;
a blocked claim holds nothing. Each result depends on all earlier results, which a window function
cannot express. Short queues are aggregated into one row per key. Hot keys are split into fixed-size
blocks, so a resource with any number of claims is still processed by many tasks.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
)

from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join, mark, coalesce_if_tiny
from lendhall.plans.ordering import assign_ids
from lendhall.plans.scratch import materialize

# Sentinel end value for a hold that is never released.
MAX_SEQ = 2**63 - 1

# Upper bounds on the claims collected into one row and on the events in one group of a task.
MAX_FOLDED_QUEUE = 10_000
BLOCK_SIZE = 100_000


def find_hot_keys(claims: DataFrame, key: str) -> DataFrame | None:
    """Return the keys with too many claims to aggregate into one row, or None if there are none."""
    hot_keys = (
        coalesce_if_tiny(claims.select(key))
        .groupBy(key)
        .agg(count(key).alias("claims"))
    )
    hot_keys = hot_keys.where(col("claims") > MAX_FOLDED_QUEUE).select(key)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def resolve_claims(
    claims: DataFrame, holds: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Add an ``is_free`` column indicating whether the resource is available to each claim.

    Args:
        claims: Rows with ``key``, a unique ``seq``, and ``until``, the later sequence number up to
            which the claim would hold the resource (null if it only checks availability).
        holds: ``key`` and ``until`` of the resources that are initially held. A resource with
            multiple holds becomes free when the last one ends.
        hot_keys: The result of :func:`find_hot_keys` for these claims or any superset of them.
    """
    if hot_keys is None:
        return _resolve_by_aggregation(claims, holds, key)
    cold_claims, hot_claims = (
        lookup_join(claims, hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    hot_holds = (
        lookup_join(holds, hot_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.max("until").alias("until"))
    )
    free_seqs = _resolve_by_traversal(
        materialize(union_by_name([hot_claims.select(key, "seq", "until"), hot_holds])),
        key,
    )
    return _resolve_by_aggregation(cold_claims, holds, key).unionByName(
        mark(hot_claims, free_seqs, "is_free")
    )


def _resolve_by_aggregation(claims: DataFrame, holds: DataFrame, key: str) -> DataFrame:
    other_columns = ", ".join(
        name for name in claims.columns if name not in (key, "seq")
    )
    claim_structs = claims.selectExpr(
        key, f"struct(seq, {other_columns}) AS claim", "NULL AS until"
    )
    queues = (
        coalesce_if_tiny(claim_structs.union(holds.selectExpr(key, "NULL", "until")))
        .groupBy(key)
        .agg(
            expr("sort_array(collect_list(claim)) AS claim"),
            expr("max(until) AS until"),
        )
    )
    is_free_expr = """aggregate(
        claim,
        struct(until, CAST(array() AS array<boolean>) AS verdicts),
        (so_far, next) -> CASE WHEN next.seq <= so_far.until
            THEN struct(so_far.until AS until, array_append(so_far.verdicts, false) AS verdicts)
            ELSE struct(next.until AS until, array_append(so_far.verdicts, true) AS verdicts) END
    ).verdicts"""
    resolved = queues.selectExpr(
        key, f"inline(arrays_zip(claim, {is_free_expr})) AS (claim, is_free)"
    )
    return resolved.selectExpr(key, "claim.*", "is_free")


def _resolve_by_traversal(claims: DataFrame, key: str) -> DataFrame:
    """Sort all claims and releases by key and ``seq``, then traverse them as a linked list.

    A claim that holds the resource points to its release; any other event points to the next one.
    The traversal therefore visits exactly the claims whose resource is free. An initial hold is
    represented as a claim with a null ``seq``, which sorts first.
    """
    releases = claims.select(key, col("until").alias("seq")).dropna().distinct()
    events, last_ids = assign_ids(
        union_by_name([claims, releases.withColumn("is_release", lit(True))]),
        "position",
        lit("events"),
        {"events": -1},
        order_by=[key, "seq", "is_release"],
    )
    release_positions = events.where("is_release").select(
        key, col("seq").alias("until"), col("position").alias("target")
    )
    steps = lookup_join(events, release_positions, [key, "until"]).select(
        "position",
        coalesce("target", col("position") + 1).alias("next"),
        when(isnull("is_release"), col("seq")).alias("seq"),
    )
    steps = materialize(steps)
    reachable = _reachable_positions(steps.drop("seq"), last_ids["events"])
    return steps.join(reachable, "position", "left_semi").select("seq").dropna()


def _reachable_positions(steps: DataFrame, last_position: int) -> DataFrame:
    """Return the positions reachable from position 0 via ``next``, which always points forward."""

    def block_id(column: str) -> Column:
        return call_function("div", col(column), lit(BLOCK_SIZE))

    def group_by_block(entry_points: DataFrame) -> GroupedData:
        flagged = mark(steps, entry_points, "is_entry")
        return flagged.withColumn("block", block_id("position")).groupBy("block")

    def find_exits(block: pd.DataFrame) -> pd.DataFrame:
        """Return the first position outside the block that is reached from each entry point."""
        block = block.sort_values("position")
        offset = int(block["position"].iloc[0])
        exits = block["next"].tolist()
        for index in reversed(range(len(exits))):
            if exits[index] - offset < len(exits):
                exits[index] = exits[exits[index] - offset]
        return block.assign(next=exits).loc[block["is_entry"], ["position", "next"]]

    def trace_path(block: pd.DataFrame) -> pd.DataFrame:
        """Return the positions in the block that are reachable from its single entry point."""
        successors = dict(zip(block["position"].tolist(), block["next"].tolist()))
        path = []
        position = block.loc[block["is_entry"], "position"].min()
        while position in successors:
            path.append(position)
            position = successors[position]
        return pd.DataFrame({"position": path}, dtype="int64")

    # Compute the exit position for every possible entry point of each block.
    cross_block_targets = steps.where(block_id("next") > block_id("position")).select(
        "next"
    )
    entry_points = (
        steps.sparkSession.range(1)
        .union(cross_block_targets)
        .toDF("position")
        .distinct()
    )
    jumps = group_by_block(entry_points).applyInPandas(
        find_exits, "position bigint, next bigint"
    )
    jumps = materialize(jumps.withColumn("reached", col("position") == 0))

    # Pointer jumping: each iteration doubles the jumps followed. A block is entered at most once.
    can_advance = col("reached") & (col("next") <= last_position)
    while not jumps.where(can_advance).isEmpty():
        frontier = jumps.where(can_advance).select(col("next").alias("position"))
        next_jumps = jumps.select(
            col("position").alias("next"), col("next").alias("further")
        )
        doubled_jumps = mark(
            lookup_join(jumps, next_jumps, "next"), frontier, "arrived"
        ).select(
            "position",
            col("further").alias("next"),
            (col("reached") | col("arrived")).alias("reached"),
        )
        jumps = materialize(doubled_jumps)

    reached_entry_points = jumps.where("reached").select("position")
    return group_by_block(reached_entry_points).applyInPandas(
        trace_path, "position bigint"
    )
