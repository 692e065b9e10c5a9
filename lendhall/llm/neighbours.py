"""Nearest-neighbour search over a sharded BM25 index of the documents still to be packed.

A block of seeds is scored against every shard. Each shard returns its top hits, and the merged
ranking is truncated at the point where a shard may have omitted a better hit. The data broadcast,
merged or collected per block is bounded regardless of corpus size.
"""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, col, get, inline

from lendhall.llm.arrays import changes, lengths_to_offsets, concat_ranges
from lendhall.llm.bm25 import (
    BagsOfWords,
    CorpusStatistics,
    InvertedIndex,
    order_queries_by_similarity,
)
from lendhall.llm.tasks import Columns, map_batches, map_partitions, save, shipped
from lendhall.llm.texts import TextBatch
from lendhall.sources.filesystem import HadoopPath

# ``is_last`` marks the final hit of a truncated ranking: more hits exist but were not retrieved.
HIT_DTYPE = np.dtype(
    [("seed", "i4"), ("score", "f4"), ("part", "i8"), ("left", "i4"), ("is_last", "?")]
)
COUNT_DTYPE = np.dtype("<u4")

# Per-block limits on merged hits and query terms. A single seed may exceed the term limit.
_HITS_PER_SEARCH = 2**21
_TERMS_PER_SEARCH = 2**22
_MIN_HITS_PER_SHARD = 4
# Each shard initially returns twice its even share of a block's seeds, plus this margin.
_SPARE_SEEDS_PER_SHARD = 16
_SHARD_SCHEMA = "part array<bigint>, content array<bigint>, left array<int>, width array<int>, postings binary"


class SeedQueries(NamedTuple):
    """A block of queries. Seed ``i`` is ``parts[i]``, and its ``terms`` start at ``offsets[i]``."""

    parts: np.ndarray
    contents: np.ndarray
    left: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


class ShardPool:
    """A BM25 index stored as one row per shard and rewritten whenever tokens are consumed."""

    def __init__(
        self,
        entries: DataFrame,
        corpus_stats: CorpusStatistics,
        term_dtype: np.dtype,
        shards: int,
        folder: str,
    ):
        """Index the ``entries`` in a new ``folder``.

        Each entry has an id (``part``), a content hash (``content``), a remaining token count
        (``left``), and binary ``terms`` and ``counts``. Entries should be stored in ``part`` order.
        """

        def build_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("part")
            terms, offsets = _decode_ragged_array(shard["terms"], term_dtype)
            bags = BagsOfWords(
                terms, _decode_ragged_array(shard["counts"], COUNT_DTYPE)[0], offsets
            )
            columns = {
                name: shard[name].to_numpy() for name in ("part", "content", "left")
            }
            columns["width"] = np.int32(np.diff(offsets))
            columns["postings"] = pickle.dumps(InvertedIndex(bags, corpus_stats))
            return pa.table({name: [value] for name, value in columns.items()})

        self._entries = entries
        self._term_type = term_dtype
        self._shard_count = shards
        self.spark = entries.sparkSession
        self._folder = folder
        self._version = 0
        sharded = entries.withColumn("shard", (col("part") % shards).cast("int"))
        by_shard = sharded.repartitionById(shards, "shard").groupBy("shard")
        self._replace(by_shard.applyInArrow(build_shard, _SHARD_SCHEMA))

    def seeds(self, max_seeds: int) -> SeedQueries:
        """Return the first unused parts with all their terms, ordered for efficient scoring."""
        candidates = self._lowest_parts(max_seeds)
        num_within_budget = np.searchsorted(
            np.cumsum(candidates["width"]), _TERMS_PER_SEARCH, "right"
        )
        candidates = candidates[: max(int(num_within_budget), 1)]
        parts, contents, remaining = (
            candidates[name].to_numpy() for name in ("part", "content", "left")
        )

        seed_ids = broadcast(self.spark.createDataFrame(candidates.select(["part"])))
        entries_in_range = self._entries.filter(
            col("part").between(int(parts[0]), int(parts[-1]))
        )
        queries = (
            entries_in_range.join(seed_ids, "part")
            .select("part", "terms")
            .toArrow()
            .sort_by("part")
        )
        terms, offsets = _decode_ragged_array(queries["terms"], self._term_type)
        order = order_queries_by_similarity(terms, offsets)
        query_lengths = np.diff(offsets)[order]
        terms = terms.take(concat_ranges(offsets[order], query_lengths))
        return SeedQueries(
            parts[order],
            contents[order],
            remaining[order],
            terms,
            lengths_to_offsets(query_lengths),
        )

    def search(self, seeds: Broadcast[SeedQueries], min_hits: int) -> DataFrame:
        """Return each seed's neighbours, best first, as ``HIT_DTYPE`` bytes in a ``hits`` column.

        Exact duplicates of a seed rank last, and ties go to the lowest part id. A block with a
        single seed gets at least ``min_hits`` hits, or all hits if there are fewer.
        """
        hits_per_seed = max(_HITS_PER_SEARCH, min_hits) // len(seeds.value.parts) + 1
        depth = max(
            hits_per_seed // self._shard_count,
            min_hits // len(seeds.value.parts),
            _MIN_HITS_PER_SHARD,
        )

        def search_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
            for columns, index in _deserialize_shards(batch):
                for group, hits in enumerate(
                    _search_shard(columns, index, seeds.value, depth)
                ):
                    yield {"group": [group], "hits": [hits.tobytes()]}

        def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            top_hits = np.empty(0, HIT_DTYPE)
            for batch in batches:
                top_hits = _truncate_rankings(
                    np.concatenate(
                        [top_hits, TextBatch.of(batch["hits"]).data.view(HIT_DTYPE)]
                    ),
                    hits_per_seed,
                )
            if len(top_hits):
                yield {"hits": [top_hits.tobytes()]}

        shard_hits = map_batches(self._shards, search_shards, "group int, hits binary")
        return map_partitions(
            shard_hits.repartition("group"), merge_hits, "hits binary"
        )

    def take(self, parts: np.ndarray, lengths: np.ndarray) -> None:
        """Consume ``lengths`` tokens from ``parts`` and remove exhausted parts from the index."""
        order = np.argsort(parts)

        def update_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
            consumed_parts, cumulative_tokens = updates.value
            for columns, index in _deserialize_shards(batch):
                start, end = (
                    consumed_parts.searchsorted(columns["part"], side)
                    for side in ("left", "right")
                )
                columns["left"] = np.int32(
                    columns["left"]
                    - (cumulative_tokens[end] - cumulative_tokens[start])
                )
                if (has_tokens := columns["left"] > 0).any():
                    filtered_columns = {
                        name: [values[has_tokens]] for name, values in columns.items()
                    }
                    yield filtered_columns | {
                        "postings": [pickle.dumps(index.only(has_tokens))]
                    }

        with shipped(
            self.spark, (parts[order], lengths_to_offsets(lengths[order]))
        ) as updates:
            self._replace(map_batches(self._shards, update_shards, _SHARD_SCHEMA))

    def _lowest_parts(self, limit: int) -> pa.Table:
        """Return the ``limit`` unused parts with the lowest ids.

        Each shard is already sorted, so only its leading entries need to be sorted globally.
        """
        column_names = ("part", "content", "left", "width")
        depth = 2 * limit // self._shard_count + _SPARE_SEEDS_PER_SHARD
        while True:
            heads = arrays_zip(
                *(F.slice(name, 1, depth).alias(name) for name in column_names)
            )
            candidates = self._shards.select(
                inline(heads), get("part", depth).alias("withheld")
            )
            lowest = candidates.orderBy("part").limit(limit).toArrow()
            # Shards absent from the result need no check: their unread parts have even higher ids.
            next_unread_parts = lowest["withheld"].drop_null().to_numpy()
            cutoff = lowest["part"][-1].as_py() if len(lowest) == limit else np.inf
            if (next_unread_parts > cutoff).all():
                return lowest
            depth *= 4

    def _replace(self, shards: DataFrame) -> None:
        # Write one file per shard so tasks are balanced and load only one shard at a time.
        self._shards = save(
            shards, f"{self._folder}/{self._version + 1}", maxRecordsPerFile="1"
        )
        HadoopPath(self.spark, f"{self._folder}/{self._version}").remove()
        self._version += 1


def _decode_ragged_array(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    encoded = TextBatch.of(column)
    return encoded.data.view(dtype), encoded.offsets // dtype.itemsize


def _deserialize_shards(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict[str, np.ndarray], InvertedIndex]]:
    for *list_scalars, postings in zip(*batch.columns):
        columns = zip(
            batch.schema.names, (scalar.values.to_numpy() for scalar in list_scalars)
        )
        yield dict(columns), pickle.loads(postings.as_buffer())


def _search_shard(
    shard: dict[str, np.ndarray], index: InvertedIndex, seeds: SeedQueries, depth: int
) -> Iterator[np.ndarray]:
    """Yield each seed's top ``depth`` hits in one shard, one group of seeds at a time."""
    has_duplicates = np.isin(seeds.contents, shard["content"])
    seed_offset = 0
    for scores in index.search(seeds.terms, seeds.offsets):
        for row in np.flatnonzero(
            has_duplicates[seed_offset : seed_offset + len(scores)]
        ):
            scores[row, shard["content"] == seeds.contents[seed_offset + row]] = -1
        rows, columns = _select_top_k_candidates(scores, depth + 1)
        hits = np.zeros(len(rows), HIT_DTYPE)
        hits["seed"], hits["score"] = seed_offset + rows, scores[rows, columns]
        hits["part"], hits["left"] = shard["part"][columns], shard["left"][columns]
        yield _truncate_rankings(hits, depth)
        seed_offset += len(scores)


def _select_top_k_candidates(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a small superset of each row's top ``k``, preferring leftmost ties."""
    # Maxima of interleaved lanes give a lower bound on the k-th highest score, and are much
    # cheaper to compute than a full selection.
    num_lanes = min(max(8 * k, 128), scores.shape[1])
    maxima = (
        scores[:, : scores.shape[1] // num_lanes * num_lanes]
        .reshape(len(scores), -1, num_lanes)
        .max(1)
    )
    thresholds = np.partition(maxima, -min(k, num_lanes))[:, -min(k, num_lanes)]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    is_tied = scores[rows, columns] == thresholds[rows]
    is_candidate = ~is_tied | (_count_preceding_marked(is_tied, rows) < k)
    return rows[is_candidate], columns[is_candidate]


def _truncate_rankings(hits: np.ndarray, depth: int) -> np.ndarray:
    """Sort each seed's hits and truncate after ``depth`` hits or the first ``is_last`` hit."""
    hits = hits.take(np.lexsort((hits["part"], -hits["score"], hits["seed"])))
    hit_counts = np.diff(np.flatnonzero(changes(hits["seed"])), append=len(hits))
    hits["is_last"] |= (concat_ranges(1, hit_counts) == depth) & np.repeat(
        hit_counts > depth, hit_counts
    )
    return hits.compress(_count_preceding_marked(hits["is_last"], hits["seed"]) == 0)


def _count_preceding_marked(mask: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the exclusive cumulative sum of ``mask`` within each run of equal ``groups``."""
    prefix_counts = np.cumsum(mask) - mask
    return prefix_counts - np.maximum.accumulate(prefix_counts * changes(groups))
