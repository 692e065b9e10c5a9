"""Pack documents into training sequences so that related documents share a context window.

Each document first fills as many full windows as it can. If it has tokens remaining, it is added to
a sharded BM25 index. A seed document starts a window, which is then filled with its highest-ranked
unused neighbours from the whole corpus. A document that overflows the window is split and its
remainder stays in the index, so only the final window needs padding.

Seeds are searched in blocks of bounded size. Their windows compete for documents, so a single task
fills them sequentially from the hits. A seed whose retrieved hits were used up by other seeds is
retried in the next block, so limiting the search depth never causes it to miss a better neighbour.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lendhall.llm.arrays import changes, lengths_to_offsets, segment_ids, concat_ranges
from lendhall.llm.bm25 import BagsOfWords, CorpusStatistics
from lendhall.llm.neighbours import COUNT_DTYPE, HIT_DTYPE, ShardPool, SeedQueries
from lendhall.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    repartition_small_input,
    save,
    settle,
    materialize_and_clean_up,
    shipped,
)
from lendhall.llm.texts import TextBatch
from lendhall.llm.tokens import Vocabulary
from lendhall.plans.ordering import assign_ids, with_running_aggregate
from lendhall.plans.scratch import scratch_path

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)
_SEEDS_PER_BLOCK = 8192
_PARTS_PER_SHARD = 8192
# A placement consumes ``length`` tokens from a part that had ``left`` tokens remaining.
_PLACEMENT_COLUMNS = ("part", "left", "length", "sequence_id", "offset")
_PLACEMENT_SCHEMA = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Assign each token of each ``text`` to exactly one sequence of at most ``window`` tokens.

    All rows are packed, including those with a null ``doc_id``; other columns are ignored.
    Duplicate rows are preserved because a data mix may repeat documents on purpose, but a seed's
    own duplicates rank last among its neighbours. A null or blank text yields only the
    end-of-document token. Long texts span several sequences and, like all texts, are indexed and
    queried with all of their terms. Seeds are chosen, and ranking ties are broken, by ascending id.
    Empty input produces an empty result.

    Args:
        shard_tokens: Approximate number of tokens per index shard. This bounds task memory;
            every seed is searched against all shards.

    Returns:
        One row per piece with ``doc_id``; its ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens; its ``sequence_id`` and ``offset`` in that sequence; and the token
        ``ids`` as little-endian 32-bit integers.
    """
    spark = documents.sparkSession
    vocab_size = vocabulary.size()
    token_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    key_columns = {"row": monotonically_increasing_id(), "content": xxhash64("ids")}
    tokenized = settle(
        _tokenize_documents(documents, vocabulary, token_dtype).withColumns(key_columns)
    )
    with_window_counts = tokenized.withColumns(
        {
            "windows": expr(f"doc_tokens div {window}"),
            "left": (col("doc_tokens") % window).cast("int"),
        }
    )
    num_rows, num_tokens, num_full_windows = with_window_counts.agg(
        count("*"), F.sum("doc_tokens"), F.sum("windows")
    ).first()
    if not num_rows:
        return spark.createDataFrame([], PIECE_SCHEMA)

    def build_packing_plan() -> DataFrame:
        pieces = _pack_full_windows(with_window_counts, window)
        if remaining_tokens := num_tokens - num_full_windows * window:
            corpus_stats = CorpusStatistics(
                _count_document_frequencies(tokenized, token_dtype, vocab_size),
                num_rows,
                num_tokens,
            )
            remainders = with_window_counts.filter(col("left") > 0).drop(
                "ids", "windows"
            )
            entries, _ = assign_ids(
                remainders, "part", lit("part"), {"part": -1}, _document_order()
            )
            num_shards = math.ceil(
                max(num_tokens / shard_tokens, num_rows / _PARTS_PER_SHARD)
            )
            pool = ShardPool(
                entries, corpus_stats, token_dtype, num_shards, scratch_path(spark)
            )
            placements = _pack_shared_windows(
                pool, window, num_full_windows, remaining_tokens
            )
            shared_pieces = placements.join(
                entries.select("part", "row", "doc_tokens"), "part"
            )
            pieces = pieces.union(
                shared_pieces.selectExpr(
                    "row", "doc_tokens - left", *_PLACEMENT_COLUMNS[2:]
                )
            )
        piece_struct = struct(*pieces.columns[1:])
        return pieces.groupBy("row").agg(collect_list(piece_struct).alias("pieces"))

    with_pieces = tokenized.join(
        materialize_and_clean_up(spark, build_packing_plan).hint("shuffle_hash"), "row"
    )
    split_input = with_pieces.select("doc_id", "doc_tokens", "ids", "pieces")
    return map_batches(split_input, partial(_cut, stored=token_dtype), PIECE_SCHEMA)


def _document_order() -> list[Column | str]:
    return [asc_nulls_last("doc_id"), "content", "row"]


def _tokenize_documents(
    documents: DataFrame, vocabulary: Vocabulary, stored: np.dtype
) -> DataFrame:
    """Encode each row's token ``ids``, distinct ``terms`` and term ``counts`` as binary columns."""
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in TextBatch.of(batch["text"]).slices():
            ids, offsets = broadcast_vocabulary.value.encode(texts)
            bags = BagsOfWords.of(ids, np.diff(offsets))
            yield {
                "doc_id": batch["doc_id"][rows],
                "doc_tokens": np.diff(offsets),
                "ids": _to_binary_array(ids.astype(stored), offsets),
                "terms": _to_binary_array(bags.terms.astype(stored), bags.offsets),
                "counts": _to_binary_array(
                    bags.counts.astype(COUNT_DTYPE), bags.offsets
                ),
            }

    schema = "doc_id bigint, doc_tokens bigint, ids binary, terms binary, counts binary"
    return map_batches(
        repartition_small_input(documents.select("doc_id", "text")),
        tokenize_batch,
        schema,
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return TextBatch(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _count_document_frequencies(
    tokenized: DataFrame, stored: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the corpus-wide document frequency of each vocabulary term."""

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                TextBatch.of(batch["terms"]).data.view(stored), minlength=vocab_size
            )
        yield {"term": np.flatnonzero(counts), "holders": counts[counts > 0]}

    partial_counts = map_partitions(
        tokenized.select("terms"), count_partition_terms, "term int, holders bigint"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return frequencies


def _pack_full_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return the pieces that each fill a whole sequence, assigning them the first sequence ids."""
    long_documents = documents.filter(col("windows") > 0).select(
        "doc_id", "content", "row", "windows"
    )
    with_running_total = with_running_aggregate(
        long_documents, "so_far", F.sum, col("windows"), [], _document_order()
    )
    return with_running_total.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS turn"
    ).selectExpr(
        "row",
        f"turn * {window} AS start",
        f"{window}L AS length",
        "so_far - windows + turn AS sequence_id",
        "0L AS offset",
    )


def _pack_shared_windows(
    pool: ShardPool, window: int, next_sequence_id: int, remaining_tokens: int
) -> DataFrame:
    """Pack the pool's remaining tokens block by block, returning ``_PLACEMENT_COLUMNS`` rows."""
    spark, block_size = pool.spark, _SEEDS_PER_BLOCK
    output_dir = scratch_path(spark)
    while remaining_tokens:
        seeds = pool.seeds(min(block_size, 2 * math.ceil(remaining_tokens / window)))
        with shipped(spark, seeds) as broadcast_seeds:
            fill_windows = partial(
                _fill_windows,
                seeds=broadcast_seeds,
                window=window,
                sequence_id=next_sequence_id,
            )
            # Every part has at least one token, so a single-seed block always gets enough hits.
            hits = pool.search(broadcast_seeds, min_hits=window).repartition(1)
            placements = save(
                map_partitions(hits, fill_windows, _PLACEMENT_SCHEMA),
                f"{output_dir}/{next_sequence_id}",
            )
        parts, lengths = map(
            np.asarray, placements.select("part", "length").toArrow().columns
        )
        placed_tokens = int(lengths.sum())
        next_sequence_id = next_sequence_id + placed_tokens // window
        remaining_tokens = remaining_tokens - placed_tokens
        if remaining_tokens:
            pool.take(parts, lengths)
        # When seeds compete for the same documents, shrink the block so each gets more hits.
        num_placed_seeds = int(np.isin(seeds.parts, parts).sum())
        block_size = min(
            max(2 * num_placed_seeds, len(seeds.parts) // 4, 1), _SEEDS_PER_BLOCK
        )
    return spark.read.schema(_PLACEMENT_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )


def _fill_windows(
    batches: Iterator[pa.RecordBatch],
    seeds: Broadcast[SeedQueries],
    window: int,
    sequence_id: int,
) -> Iterator[Columns]:
    """Fill one window per seed in id order, skipping seeds whose truncated ranking is too short."""
    rankings = {}
    for batch in batches:
        hits = TextBatch.of(batch["hits"]).data.view(HIT_DTYPE)
        for seed_hits in np.split(hits, np.flatnonzero(changes(hits["seed"]))[1:]):
            rankings[int(seed_hits["seed"][0])] = seed_hits

    placements, remaining_by_part = [], {}
    for seed_index in np.argsort(seeds.value.parts).tolist():
        seed = int(seeds.value.parts[seed_index])
        if not (
            filled := remaining_by_part.get(seed, int(seeds.value.left[seed_index]))
        ):
            continue
        ranking, pieces = rankings[seed_index], [(seed, filled, filled, sequence_id, 0)]
        for part, num_tokens in zip(ranking["part"].tolist(), ranking["left"].tolist()):
            if part != seed and (num_tokens := remaining_by_part.get(part, num_tokens)):
                pieces.append(
                    (
                        part,
                        num_tokens,
                        min(num_tokens, window - filled),
                        sequence_id,
                        filled,
                    )
                )
                if (filled := filled + num_tokens) >= window:
                    break
        if filled >= window or not ranking["is_last"][-1]:
            remaining_by_part.update(
                (part, num_tokens - length) for part, num_tokens, length, *_ in pieces
            )
            placements += pieces
            sequence_id += 1
    yield dict(
        zip(
            _PLACEMENT_COLUMNS,
            np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
        )
    )


def _cut(batch: pa.RecordBatch, stored: np.dtype) -> Iterator[Columns]:
    """Split each document's token ``ids`` according to its ``pieces``, one row per piece."""
    for rows, chunk in TextBatch.of(batch["ids"]).slices():
        doc_indices = segment_ids(batch["pieces"][rows].value_lengths().to_numpy())
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"][rows].flatten())
        starts = (
            chunk.offsets[doc_indices] // stored.itemsize + pieces["start"].to_numpy()
        )
        lengths = pieces["length"].to_numpy()
        ids = chunk.data.view(stored).take(concat_ranges(starts, lengths))
        yield {
            **{
                name: batch[name][rows].take(doc_indices)
                for name in ("doc_id", "doc_tokens")
            },
            **dict(zip(pieces.schema.names, pieces.columns)),
            "ids": _to_binary_array(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
