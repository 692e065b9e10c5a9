"""Weighted mixing of sources by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into equal-length blocks. Each output shard
samples how many of its slots to allocate to each source. A source's slots are mapped to its blocks
by a pseudorandom permutation that changes every epoch, and the blocks are joined by index.

Planning needs only document sizes; texts are shuffled once, and only for outputs that include them.
Sources are stored as DataFrame rows throughout, so any number of sources is supported and the data
may be heavily skewed towards one of them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lendhall.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges, mix64
from lendhall.llm.corpus import quoted_column_names, deduplicate_by_id
from lendhall.llm.samples import uniform_hash
from lendhall.llm.tasks import Columns, map_batches, settle
from lendhall.llm.texts import TextBatch
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregate

# Number of shards that one task samples from the group's exact share of each source's slots.
SHARDS_PER_GROUP = 64

_SLOT_SCHEMA = "shard bigint, position bigint, source_key string, epoch bigint, block bigint, words bigint"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a weighted mix of sources.

    Attributes:
        sizes: ``doc_id``, ``source`` and ``size`` of each document.
        sources: ``source``, ``source_size`` and ``target`` of each source.
        pieces: The document spans assigned to each ``shard`` and ``position``. A span covers
            ``words`` words of ``doc_id`` from word index ``start``, is placed at ``offset`` within
            the block, and is sampled in ``epoch``.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def account(self) -> DataFrame:
        """Report the number of words sampled from each document.

        Returns:
            ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and
            ``source``.
        """
        sampled_words = self.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        doc_stats = self.sizes.join(sampled_words, "doc_id", "left").fillna(
            {"taken": 0}
        )
        joined = lookup_join(
            _with_source_key(doc_stats),
            _with_source_key(self.sources).drop("source"),
            "source_key",
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return the mix as ``shard``, ``position`` and ``text``, with spans joined by newlines."""
        span = struct("start", "words", "shard", "position", "offset")
        doc_spans = self.pieces.groupBy("doc_id").agg(collect_list(span).alias("piece"))
        texts = deduplicate_by_id(documents.select("doc_id", "text")).join(
            doc_spans, "doc_id"
        )
        span_texts = texts.withColumn("text", _extract_word_spans("text", "piece"))
        sorted_spans = sort_array(collect_list(struct("piece.offset", "text")))
        return (
            span_texts.select(inline(arrays_zip("piece", "text")))
            .groupBy("piece.shard", "piece.position")
            .agg(array_join(sorted_spans["text"], "\n").alias("text"))
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the mix as rows of ``documents``, one for each epoch that samples a document.

        Fully sampled documents are unchanged. Otherwise ``text`` holds the sampled spans, joined by
        newlines.
        """
        starts = collect_list("start")
        ends = collect_list(col("start") + col("words"))
        merged_spans = zip_with(
            sort_array(array_except(starts, ends)),
            sort_array(array_except(ends, starts)),
            lambda start, end: struct(
                start.alias("start"), (end - start).alias("words")
            ),
        )
        epoch_spans = self.pieces.groupBy("doc_id", "epoch").agg(
            merged_spans.alias("stretches")
        )
        other_columns = quoted_column_names(documents.drop("text"))
        deduplicated = deduplicate_by_id(documents, by=["text", "source"])
        nested = deduplicated.select(
            "doc_id", "text", struct(*other_columns).alias("row")
        )
        text = array_join(_extract_word_spans("text", "stretches"), "\n")
        sampled = nested.join(epoch_spans, "doc_id").select("row.*", text.alias("text"))
        return sampled.select(quoted_column_names(documents))


def measure_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count of the full ``text``.

    Other columns are ignored. Null texts have size 0. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice, texts in TextBatch.of(batch["text"]).slices():
            passthrough = {
                name: batch[name][row_slice] for name in ("doc_id", "source")
            }
            yield passthrough | {"size": np.diff(texts.words().offsets)}

    documents = deduplicate_by_id(
        documents.select("doc_id", "text", "source"), by=["text", "source"]
    )
    return settle(
        map_batches(documents, count_words, "doc_id bigint, source string, size bigint")
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_running_aggregate(
        sources, "rank", F.sum, lit(1), [], [asc_nulls_last("source")]
    )
    weight_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``volume`` times the total word count across sources in proportion to ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. Each source contributes its target, rounded to whole words, and
    no word is sampled more than ``max_epochs`` times. A null source is treated as a regular source.
    Sources with no words or no positive weight contribute nothing. Long documents span multiple
    blocks. Empty input gives an empty mix. The result is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    source_sizes = _with_source_key(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    source_weights = _with_source_key(
        weights.groupBy("source").agg(F.max("weight").alias("weight"))
    ).drop("source")
    sources = _compute_targets(
        settle(source_sizes.join(source_weights, "source_key", "left")),
        volume,
        max_epochs,
    )
    slots = _slots(sources, block_words, shard_blocks, seed)

    doc_offsets = with_running_aggregate(
        _with_source_key(sizes).filter(col("size") > 0).drop("source"),
        *("end", F.sum, col("size"), ["source_key"], ["doc_id"]),
    )
    first_block = expr(f"(end - size) div {block_words}")
    last_block = expr(f"(end - 1) div {block_words}")
    doc_blocks = doc_offsets.withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    document_start = col("end") - col("size")
    block_start = col("block") * block_words
    start = greatest(document_start, block_start)
    spans = doc_blocks.join(slots.hint("merge"), ["source_key", "block"]).select(
        "shard",
        "position",
        (start - block_start).alias("offset"),
        "doc_id",
        "epoch",
        (start - document_start).alias("start"),
        (least("end", block_start + col("words")) - start).alias("words"),
    )
    source_targets = sources.select("source", "source_size", "target")
    return MixPlan(sizes, source_targets, spans.filter(col("words") > 0))


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four with cycle walking: the network is reapplied
    until the value is in range. No lookup table is needed, regardless of size.
    """
    half_bits = ((np.frexp(np.maximum(sizes - 1, 1))[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        round_key = keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            round_key = mix64(round_key + 1)
            left, right = right, left ^ (mix64(right + round_key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``capacities``, resampling any overflow."""
    counts = np.zeros_like(capacities)
    while num_unfilled := num_slots - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add ``source_key``, a non-null join key that maps one-to-one to ``source``."""
    return df.withColumn("source_key", coalesce(concat(lit("="), "source"), lit("")))


def _compute_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no more sources are capped."""
    weight = greatest("weight", lit(0.0))
    cap = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per shard slot, with its assigned block and the number of words to use."""
    blocks_per_epoch = f"(source_size + {block_words - 1}) div {block_words}"
    partial_epoch_blocks = (
        f"(quota % source_size + {block_words - 1}) div {block_words}"
    )
    quotas = (
        sources.select(
            "source_key", "source_size", F.round("target").cast("bigint").alias("quota")
        )
        .filter(col("quota") > 0)
        .withColumn(
            "slots",
            expr(
                f"(quota div source_size) * ({blocks_per_epoch}) + {partial_epoch_blocks}"
            ),
        )
        .withColumn("key", xxhash64("source_key", lit(seed)))
    )
    total_slots = quotas.agg(F.sum("slots")).first()[0] or 1
    num_groups = math.ceil(total_slots / (SHARDS_PER_GROUP * shard_blocks))
    shards_per_group = math.ceil(total_slots / (num_groups * shard_blocks))

    # If a source has fewer slots than there are groups, assign one each to evenly spaced groups.
    num_shares = least("slots", lit(num_groups))
    phase = floor(uniform_hash("key") * num_groups)
    allocations = (
        quotas.withColumns({"shares": num_shares, "phase": phase})
        .withColumn("share", explode(sequence(lit(0), num_shares - 1)))
        .withColumn("group", expr(f"(share * {num_groups} + phase) div shares"))
        .withColumn("first", expr("share * slots div shares"))
        .withColumn("count", expr("(share + 1) * slots div shares - first"))
    )

    def fill_group(group: pa.Table) -> pa.Table:
        return _fill_shards(
            group.sort_by("source_key"), shards_per_group, block_words, seed
        )

    # Groups have few rows but are expensive to process, so AQE must not coalesce their partitions.
    return (
        allocations.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(fill_group, _SLOT_SCHEMA)
    )


def _fill_shards(
    group: pa.Table, num_shards: int, block_words: int, seed: int
) -> pa.Table:
    """Distribute one group's slots across its shards and map each slot to a block of its source."""
    group_id = group["group"][0].as_py()
    rng = np.random.default_rng([seed, group_id])
    remaining = group["count"].to_numpy().copy()
    next_slots = group["first"].to_numpy().copy()
    assignments = []
    for shard in range(num_shards):
        counts = sample_capped_multinomial(
            rng, remaining.sum() // (num_shards - shard), remaining
        )
        shard_ids = np.full(counts.sum(), group_id * num_shards + shard)
        positions = rng.permutation(counts.sum())
        assignments.append(
            (
                shard_ids,
                positions,
                segment_ids(counts),
                concat_ranges(next_slots, counts),
            )
        )
        remaining -= counts
        next_slots += counts
    shard_ids, positions, source_indices, slots = map(np.concatenate, zip(*assignments))

    # A source's partial block is last in every epoch, so the word count before any slot is known.
    size, quota, key = (
        group[name].to_numpy()[source_indices]
        for name in ("source_size", "quota", "key")
    )
    epochs, blocks = np.divmod(slots, -(-size // block_words))
    word_counts = np.minimum(block_words, quota - epochs * size - blocks * block_words)
    is_full = blocks < size // block_words
    epoch_keys = mix64(mix64(key) + epochs.astype(np.uint64))
    blocks[is_full] = permute(
        blocks[is_full], (size // block_words)[is_full], epoch_keys[is_full]
    )
    columns = (
        shard_ids,
        positions,
        group["source_key"].take(source_indices),
        epochs,
        blocks,
        word_counts,
    )
    return pa.table(
        list(columns), ["shard", "position", "source_key", "epoch", "block", "words"]
    )


def _extract_word_spans(text_col: str, spans_col: str) -> Column:
    """Extract the substring for each (``start``, ``words``) span, preserving its whitespace."""

    @arrow_udf("array<binary>")
    def extract_spans(text_array: pa.Array, span_array: pa.Array) -> pa.Array:
        results = []
        for row_slice, texts in TextBatch.of(text_array).slices():
            words = texts.words()
            spans = span_array[row_slice]
            span_counts = spans.value_lengths().to_numpy()
            flat_spans = spans.flatten()
            row_ids = segment_ids(span_counts)
            first_word = words.offsets[row_ids] + flat_spans.field("start").to_numpy()
            last_word = first_word + flat_spans.field("words").to_numpy() - 1
            starts = np.where(
                first_word == words.offsets[row_ids],
                texts.offsets[row_ids],
                words.starts[first_word],
            )
            ends = words.starts[last_word] + words.lengths[last_word]
            ends = np.where(
                last_word + 1 == words.offsets[row_ids + 1],
                texts.offsets[row_ids + 1],
                ends,
            )
            substrings = [
                texts.data[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            results.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(span_counts), pa.array(substrings, pa.binary())
                )
            )
        return pa.concat_arrays(results)

    return extract_spans(text_col, spans_col).cast("array<string>")
