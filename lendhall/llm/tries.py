"""Assign node ids in a trie that is too large for one machine.

In sorted order, each word reuses the previous word's nodes for their common prefix and creates new
nodes for the rest. Each partition of the sorted words assigns its ids independently. Only nodes on
the path of a partition's first word can already have ids from an earlier partition, and those few
are remapped afterwards.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    get,
    isnotnull,
    lit,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from lendhall.llm.arrays import lengths_to_offsets, concat_ranges
from lendhall.llm.tasks import Columns, map_partitions, settle

ROOT = 0
_NODES_PER_PARTITION = 2**40


def build_trie_paths(words_df: DataFrame, spelling_col: Column) -> DataFrame:
    """Return the trie ``path`` of each ``word_id``. Spellings must be distinct and non-empty.

    Element ``n`` is the node reached after ``n`` code points. Two words share that node if and only
    if their first ``n`` code points match. A path may be truncated once no other word shares it.
    """
    spellings_df = words_df.select("word_id", spelling_col.alias("spelling"))
    sorted_df = spellings_df.repartitionByRange("spelling").sortWithinPartitions(
        "spelling"
    )
    schema = "word_id bigint, slice int, path array<bigint>, edge string"
    partitioned_df = sorted_df.withColumn("slice", spark_partition_id())
    paths_df = settle(map_partitions(partitioned_df, _number_trie_nodes, schema))

    def remap_node(node_id: Column) -> Column:
        local_id = node_id % _NODES_PER_PARTITION
        inherited_id = get("inherited", (local_id - 1).cast("int"))
        return when(local_id <= size("inherited"), inherited_id).otherwise(node_id)

    path = array_prepend(transform("path", remap_node), lit(ROOT).cast("bigint"))
    return paths_df.join(_inherited(paths_df), "slice").select(
        "word_id", path.alias("path")
    )


def _number_trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Number a partition's nodes from 1, emitting each batch's first and last word as ``edge``."""
    prev_word = ""
    prev_path = np.empty(0, np.int64)
    node_count = 0
    for batch in batches:
        spellings = batch["spelling"].to_pylist()
        words = [prev_word, *spellings]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(word) for word in words])
        offsets = lengths_to_offsets(lengths)
        depths = concat_ranges(0, lengths)
        lcp = _common_prefix_lengths(code_points, lengths)

        is_new = depths >= np.repeat(np.append(len(prev_word), lcp), lengths)
        nodes = (
            batch["slice"][0].as_py() * _NODES_PER_PARTITION
            + node_count
            + np.cumsum(is_new)
        )
        node_count += int(is_new.sum())
        nodes[: len(prev_word)], is_new[: len(prev_word)] = prev_path, True
        # Forward-fill the remaining positions with the most recent new node at the same depth.
        by_depth = np.argsort(depths, kind="stable")
        nodes[by_depth] = nodes[by_depth[is_new[by_depth]]][
            np.cumsum(is_new[by_depth]) - 1
        ]
        prev_word = words[-1]
        prev_path = nodes[offsets[-2] :]

        is_boundary = np.isin(np.arange(len(spellings)), [0, len(spellings) - 1])
        path_lengths = np.where(
            is_boundary, lengths[1:], np.maximum(lcp, np.roll(lcp, -1))
        )
        path_nodes = nodes[concat_ranges(offsets[1:-1], path_lengths)]
        yield {
            "word_id": batch["word_id"],
            "slice": batch["slice"],
            "path": pa.ListArray.from_arrays(
                lengths_to_offsets(path_lengths), path_nodes
            ),
            "edge": pa.array(spellings, pa.string(), mask=~is_boundary),
        }


def _common_prefix_lengths(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent words."""
    offsets = lengths_to_offsets(lengths)
    max_lcp = np.minimum(lengths[:-1], lengths[1:])
    mismatches = np.flatnonzero(
        chars[concat_ranges(offsets[:-2], max_lcp)]
        != chars[concat_ranges(offsets[1:-1], max_lcp)]
    )
    starts = lengths_to_offsets(max_lcp)
    first_mismatch = np.append(mismatches, starts[-1])[
        np.searchsorted(mismatches, starts[:-1])
    ]
    return np.minimum(max_lcp, first_mismatch - starts[:-1])


def _inherited(paths_df: DataFrame) -> DataFrame:
    """Return, per ``slice``, the ids that earlier partitions assigned to its leading nodes.

    Only the first and last word of each partition are collected to the driver.
    """
    boundary_words = paths_df.filter(isnotnull("edge")).groupBy("slice")
    partition_bounds = boundary_words.agg(
        F.min("edge"), F.max(struct("edge", "path"))
    ).collect()
    inherited, prev_word, prev_path = {}, "", []
    for partition_id, first_word, (last_word, path) in sorted(partition_bounds):
        node_ids = inherited[partition_id] = prev_path[
            : len(commonprefix([prev_word, first_word]))
        ]
        shared_depth = min(len(node_ids), len(commonprefix([first_word, last_word])))
        prev_word = last_word
        prev_path = node_ids[:shared_depth] + path[shared_depth:]
    columns = {"slice": list(inherited), "inherited": list(inherited.values())}
    arrow_schema = pa.schema({"slice": pa.int32(), "inherited": pa.list_(pa.int64())})
    return paths_df.sparkSession.createDataFrame(pa.table(columns, arrow_schema))
