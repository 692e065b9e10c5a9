"""Iterative message passing over a bipartite graph.

Each side's nodes are hash-partitioned into blocks of bounded size, whose edges are persisted on
the executors as arrays. An iteration then shuffles one row of arrays per pair of blocks, whereas a
join would shuffle the edges and then one message per edge. The edges of a high-degree node (a hub)
are split across consecutive blocks, starting at its home block. The ``crowd`` column holds the
degree of a hub and is zero for all other nodes.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendhall.plans.joins import is_tiny, lookup_join
from lendhall.plans.parallel import for_each
from lendhall.plans.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task holds at a time, and the degree above which a node is a hub.
EDGES_PER_BLOCK = 3_000_000
EDGES_PER_PART = 100_000
# Number of iterations planned as one query before lineage is truncated.
ITERATIONS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class EdgeBlocks:
    """A bipartite graph of ``size`` edges, partitioned into ``count`` blocks per side.

    Each side is identified by the name of its id column.

    Attributes:
        nodes: For each side, the id and ``degree`` of every node.
        blocks: For each side, one row of serialized ``edges`` per ``block``.
    """

    size: int
    count: int
    nodes: dict[str, DataFrame]
    blocks: dict[str, DataFrame]

    def best_labels(
        self, labelled_nodes: DataFrame, gain_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Select the highest-gain neighbour label for each node on the opposite side.

        Args:
            labelled_nodes: Every node of one side as four integer columns: id, degree, label and
                label weight.
            gain_fn: Scores labels given three arrays: the number of neighbours with the label, the
                node's degree and the label's weight. Ties go to the highest label.

        Returns:
            Each node's id and ``degree``, with its best ``gain`` and ``label``.
        """

        def select_best_labels(messages: pa.Table) -> pa.Table:
            ids, labels, weights, hub_degrees, counts = _aggregate_label_messages(
                messages
            )
            starts = _run_starts(ids)
            run_lengths = np.diff(starts, append=len(ids))
            degrees = np.maximum(np.add.reduceat(counts, starts), hub_degrees[starts])
            gains = gain_fn(counts, np.repeat(degrees, run_lengths), weights)
            is_best = gains == np.repeat(
                np.maximum.reduceat(gains, starts), run_lengths
            )
            best_indices = np.maximum.reduceat(np.arange(len(ids)) * is_best, starts)
            columns = (
                ids[best_indices],
                degrees,
                gains[best_indices],
                labels[best_indices],
            )
            return pa.table(list(columns), [side, "degree", "gain", "label"])

        side = self._other(labelled_nodes.columns[0])
        messages = (
            self._sent_labels(labelled_nodes)
            .repartitionById(self.count, "block")
            .groupBy("block")
        )
        schema = f"{side} bigint, degree bigint, gain double, label bigint"
        best_per_block = materialize(messages.applyInArrow(select_best_labels, schema))
        is_hub = col("degree") > EDGES_PER_PART
        best_choice = F.max(struct("gain", "label")).alias("choice")
        hub_labels = (
            best_per_block.where(is_hub).groupBy(side, "degree").agg(best_choice)
        )
        hub_labels = materialize(hub_labels.select(side, "degree", "choice.*"))
        return best_per_block.where(~is_hub).union(hub_labels)

    def label_pairs(self, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
        """Return partial edge counts from label ``a`` to label ``b``; callers must sum ``count``.

        ``src_nodes`` and ``dst_nodes`` each hold every node of one side as id, degree and label.
        """

        def count_label_pairs(
            messages: pa.Table, block_nodes: pa.Table
        ) -> Iterator[tuple]:
            ids, src_labels, _, _, counts = _aggregate_label_messages(messages)
            dst_labels = block_nodes["label"].to_numpy()[
                _find_indices(block_nodes["id"].to_numpy(), ids)
            ]
            yield tuple(_sum_by_key(np.stack([src_labels, dst_labels, counts])))

        messages = self._sent_labels(src_nodes.withColumn("weight", lit(0)))
        block_nodes = self._in_blocks(dst_nodes.toDF("id", "degree", "label"))
        return _cogroup_by_block(
            messages, block_nodes, count_label_pairs, "a bigint, b bigint, count bigint"
        )

    def diffuse(
        self,
        side: str,
        iterations: int,
        start: float,
        update_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Propagate scores and return the ``degree`` and final ``score`` of each node of ``side``.

        All scores are initialized to ``start``. In each iteration, every node divides its score
        evenly among its neighbours, and ``update_fn`` maps the received sums to new scores. Each
        iteration computes only the side that the result depends on.
        """

        def make_send_fn(score_fn: Callable) -> Callable:
            def send_scores(block: pa.Table, messages: pa.Table) -> Iterator[tuple]:
                nodes, degrees, routes = _deserialize_block(block)
                contributions = score_fn(_sum_messages(nodes, messages)) / degrees
                for home_block, hub_degree, neighbours, src_indices in routes:
                    sums = np.add.reduceat(
                        contributions[src_indices],
                        _run_starts(*_decompress_columns(neighbours)),
                    )
                    yield [home_block], [hub_degree], [neighbours], [sums.tobytes()]

            return send_scores

        def compute_final_scores(
            block: pa.Table, messages: pa.Table
        ) -> Iterator[tuple]:
            nodes, degrees, _ = _deserialize_block(block)
            yield nodes, degrees, score_fn(_sum_messages(nodes, messages))

        src_side = self._other(side) if iterations % 2 else side
        messages = (
            self.blocks[src_side]
            .selectExpr("block", "edges AS ids", "edges AS sums")
            .limit(0)
        )
        schema, score_fn = (
            "home int, crowd bigint, ids binary, sums binary",
            lambda sums: sums + start,
        )
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                messages = materialize(messages)
            outgoing = _cogroup_by_block(
                self.blocks[src_side], messages, make_send_fn(score_fn), schema
            )
            messages = outgoing.select(
                self._each_block(col("home"), "crowd"), "ids", "sums"
            )
            src_side, score_fn = self._other(src_side), update_fn
        schema = f"{side} bigint, degree bigint, score double"
        return _cogroup_by_block(
            self.blocks[side], messages, compute_final_scores, schema
        ).dropDuplicates([side])

    def _other(self, side: str) -> str:
        return next(name for name in self.nodes if name != side)

    def _each_block(self, home_block: Column, degree_col: str) -> Column:
        block_ids = sequence(
            home_block, home_block + _num_splits(degree_col, self.count) - 1
        )
        return explode(
            transform(block_ids, lambda block_id: block_id % self.count)
        ).alias("block")

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        return nodes.select(
            self._each_block(_home_block("id", self.count), "degree"), "*"
        ).drop("degree")

    def _sent_labels(self, labelled_nodes: DataFrame) -> DataFrame:
        """Build label-count messages for each ``block`` of the opposite side.

        Messages to a hub are partitioned by label across its blocks.
        """
        num_blocks = self.count
        edges_per_split = EDGES_PER_PART

        def send_labels(block: pa.Table, block_nodes: pa.Table) -> Iterator[tuple]:
            nodes, _, routes = _deserialize_block(block)
            indices = _find_indices(block_nodes["id"].to_numpy(), nodes)
            labels, weights = (
                block_nodes[name].to_numpy()[indices] for name in ("label", "weight")
            )
            for home_block, hub_degree, neighbours, src_indices in routes:
                columns = (
                    *_decompress_columns(neighbours),
                    labels[src_indices],
                    weights[src_indices],
                    hub_degree,
                    1,
                )
                label_counts = _sum_by_key(np.stack(np.broadcast_arrays(*columns)))
                split_ids = label_counts[1] % min(
                    max(math.ceil(hub_degree / edges_per_split), 1), num_blocks
                )
                for split_id in np.unique(split_ids):
                    yield [(home_block + split_id) % num_blocks], [
                        _compress_columns(label_counts[:, split_ids == split_id])
                    ]

        block_nodes = self._in_blocks(
            labelled_nodes.toDF("id", "degree", "label", "weight")
        )
        return _cogroup_by_block(
            self.blocks[labelled_nodes.columns[0]],
            block_nodes,
            send_labels,
            "block int, tallies binary",
        )


@contextmanager
def edge_blocks(edges: DataFrame) -> Iterator[EdgeBlocks]:
    """Partition ``edges``, which must be distinct pairs of non-null ids, into persisted blocks.

    The blocks are unpersisted on exit, so results should be computed inside the context.
    """
    edges = materialize(edges.sortWithinPartitions(edges.columns))
    spark = edges.sparkSession
    sides = edges.columns
    num_edges = edges.count()
    parallelism = 1 if is_tiny(edges) else spark.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(num_edges / EDGES_PER_BLOCK), parallelism)

    def compute_degrees(side: str) -> DataFrame:
        return materialize(edges.groupBy(side).agg(F.count("*").alias("degree")))

    def find_hubs(side: str) -> DataFrame:
        return materialize(nodes[side].where(col("degree") > EDGES_PER_PART))

    nodes, annotated_edges = for_each(spark, sides, compute_degrees), edges
    for side, hubs in for_each(spark, sides, find_hubs).items():
        annotated_edges = lookup_join(
            annotated_edges, hubs.toDF(side, f"{side}_crowd"), side
        ).fillna(0)
    blocks = {
        side: _build_blocks(
            annotated_edges.select(side, f"{side}_crowd", other, f"{other}_crowd"),
            num_blocks,
        )
        for side, other in (sides, sides[::-1])
    }
    try:
        for_each(
            spark,
            sides,
            lambda side: blocks[side].persist(StorageLevel.DISK_ONLY).count(),
        )
        yield EdgeBlocks(num_edges, num_blocks, nodes, blocks)
    finally:
        for persisted_df in blocks.values():
            persisted_df.unpersist()


def _home_block(id_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(num_blocks)).cast("int")


def _num_splits(degree_col: str, num_blocks: int) -> Column:
    required_splits = greatest(ceil(col(degree_col) / EDGES_PER_PART), lit(1))
    return least(required_splits, lit(num_blocks)).cast("int")


def _build_blocks(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Build the blocks for the first column's side, partitioned so no iteration shuffles them."""
    split_id = pmod(xxhash64("id", "neighbour"), _num_splits("own_crowd", num_blocks))
    return (
        edges.toDF("id", "own_crowd", "neighbour", "crowd")
        .withColumn(
            "block",
            ((_home_block("id", num_blocks) + split_id) % num_blocks).cast("int"),
        )
        .repartitionById(num_blocks, "block")
        .withColumn("home", _home_block("neighbour", num_blocks))
        .groupBy("block")
        .applyInArrow(_serialize_block, "block int, edges binary")
        # Use more partitions than blocks to reduce hash collisions.
        .repartition(3 * num_blocks, "block")
    )


def _serialize_block(edges: pa.Table) -> pa.Table:
    """Serialize a block's nodes, their degrees and its routing table into one row.

    There is one route per neighbour home block and hub degree. A route stores its edges sorted by
    neighbour, as the neighbour ids and the indices of the block's own nodes.
    """
    column_names = "id", "own_crowd", "neighbour", "crowd", "home"
    ids, src_hub_degrees, neighbours, dst_hub_degrees, home_blocks = (
        edges[name].to_numpy() for name in column_names
    )
    nodes, first_indices, node_indices, counts = np.unique(ids, True, True, True)
    order = np.lexsort((neighbours, dst_hub_degrees, home_blocks))
    routes = []
    for edge_indices in np.split(
        order, _run_starts(home_blocks[order], dst_hub_degrees[order])[1:]
    ):
        endpoints = _compress_columns(neighbours[edge_indices][None]), node_indices[
            edge_indices
        ].astype(np.int32)
        routes.append(
            (
                int(home_blocks[edge_indices[0]]),
                int(dst_hub_degrees[edge_indices[0]]),
                *endpoints,
            )
        )
    payload = pickle.dumps(
        (nodes, np.maximum(counts, src_hub_degrees[first_indices]), routes)
    )
    return pa.table({"block": edges["block"][:1], "edges": [payload]})


def _deserialize_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    return pickle.loads(block["edges"][0].as_buffer())


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup both DataFrames by ``block`` and apply ``func`` to each block present in ``left``.

    ``func`` receives both sides as Arrow tables and yields tuples of output columns.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_block(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        results = func(left_table, right_table) if len(left_table) else ()
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy("block") for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_block, spark_schema)


def _aggregate_label_messages(messages: pa.Table) -> np.ndarray:
    """Return id, label, label weight, hub degree and total count, sorted by node and label."""
    return _sum_by_key(
        np.hstack(
            [
                _decompress_columns(payload.as_buffer())
                for payload in messages["tallies"]
            ]
        )
    )


def _sum_messages(nodes: np.ndarray, messages: pa.Table) -> np.ndarray:
    totals = np.zeros(len(nodes))
    for compressed_ids, sums in zip(messages["ids"], messages["sums"]):
        [ids] = _decompress_columns(compressed_ids.as_buffer())
        ids = ids[_run_starts(ids)]
        indices = np.searchsorted(nodes, ids) % len(nodes)
        # A hub may be missing from one of its blocks if none of its edges were hashed there.
        is_in_block = nodes[indices] == ids
        totals[indices[is_in_block]] += np.frombuffer(sums.as_buffer())[is_in_block]
    return totals


def _sum_by_key(columns: np.ndarray) -> np.ndarray:
    """Sort and group by the first two columns, summing the last column within each group."""
    order = np.lexsort(columns[1::-1])
    starts = _run_starts(*columns[:2, order])
    aggregated = columns[:, order[starts]]
    aggregated[-1] = np.add.reduceat(columns[-1, order], starts)
    return aggregated


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. The input must not be empty."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(True, is_boundary))


def _find_indices(ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], target_ids)]


def _compress_columns(columns: np.ndarray) -> bytes:
    """Compress integer columns with zstd. The first column is sorted, so it is delta-encoded."""
    encoded = np.array(columns, np.int64, order="C")
    encoded[0] = np.diff(encoded[0], prepend=0)
    return pickle.dumps(
        (encoded.shape, pa.compress(encoded.ravel(), "zstd", asbytes=True))
    )


def _decompress_columns(payload: bytes) -> np.ndarray:
    shape, compressed = pickle.loads(payload)
    decompressed = pa.decompress(compressed, 8 * math.prod(shape), "zstd")
    columns = np.frombuffer(decompressed, np.int64).reshape(shape).copy()
    columns[0] = np.cumsum(columns[0])
    return columns
