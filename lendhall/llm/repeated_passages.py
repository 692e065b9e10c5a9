"""Exact substring deduplication across a corpus, using prefix-free parsing.

1. A minimizer prefilter drops windows that are provably unique. The remaining candidates are
   highly repetitive.
2. The candidates are split into excerpts whose windows share an anchor, and bucketed by that
   anchor, so identical windows land in the same bucket.
3. Each task splits its excerpts at rolling-hash triggers into a phrase dictionary and a parse of
   phrase ids. Their suffix arrays are combined to sort the windows, and the earliest in each group
   of identical windows is a first occurrence. Skewed buckets are salted into sub-buckets, whose
   first occurrences are rebucketed and sorted again.
4. Candidate windows that are not first occurrences are removed.

Hashes only select which windows to compare. Equality is decided on bytes, so hash collisions do
not affect the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from lendhall.llm.arrays import (
    changes,
    factorize,
    segment_ids,
    split_by_budget,
    concat_ranges,
    mix64,
)
from lendhall.llm.corpus import deduplicate_by_id
from lendhall.llm.phrases import (
    PrefixFreeParser,
    Windows,
    split_by_anchor,
    extract_spans,
)
from lendhall.llm.suffix_order import sort_windows
from lendhall.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    settle,
    materialize_and_clean_up,
)
from lendhall.llm.texts import CHUNK_BYTES, TextBatch
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join

_EXCERPT_SCHEMA = "bucket bigint, doc_id bigint, start int, excerpt binary"
_FIRST_OCCURRENCE_SCHEMA = "doc_id bigint, start int, end int, excerpt binary"
_PREFILTER_BYTES = 8 * 2**20
_SORT_BATCH_SIZE = 2048


def remove_repeated_passages(
    documents: DataFrame,
    parser: PrefixFreeParser = PrefixFreeParser(),
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a window of ``parser.length`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by byte offset. Windows never span documents, may
    overlap their earlier occurrence, and are matched against the original input.

    Reads ``doc_id`` and ``text`` and ignores other columns. Null text is treated as empty, text
    shorter than a window is unchanged, and long text is never truncated. Rows with a null id are
    dropped, and the rest are deduplicated by id. Empty input gives an empty result.

    Args:
        max_bucket_size: Buckets with more excerpts are split across tasks into sub-buckets of
            about this size. This bounds task memory and does not affect the result.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges as ``start``
        and exclusive ``end``) and ``kept``, which is binary because a removal may split a
        multi-byte character.
    """
    if max_bucket_size < 2:
        raise ValueError("a part of a bucket must hold at least two excerpts")
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    repeats = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_repeated_runs(documents, parser, max_bucket_size),
    )
    return map_batches(
        documents.join(repeats, "doc_id", "left"),
        partial(_cut, length=parser.length),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
    )


def _find_repeated_runs(
    documents: DataFrame, parser: PrefixFreeParser, max_bucket_size: int
) -> DataFrame:
    """Find each document's runs of consecutive windows that also occur earlier in the corpus."""

    def bucket_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = TextBatch.of(batch["text"])
        doc_offsets = np.zeros(len(batch), np.int64)
        return _bucket_excerpts(
            batch["doc_id"],
            doc_offsets,
            texts,
            _batch_to_windows(batch),
            parser.length,
            1,
        )

    candidates = settle(
        _merge_runs_by_document(_prefilter_by_minimizer(documents, parser.length))
    )
    excerpts = map_batches(
        documents.join(candidates, "doc_id"), bucket_batch, _EXCERPT_SCHEMA
    )
    resolved_dfs = []
    for anchor_thirds in count(2):
        first_occurrences, is_final = _deduplicate_buckets(
            settle(excerpts, "zstd"), parser, max_bucket_size
        )
        resolved_dfs.append(first_occurrences.filter(isnull("excerpt")))
        if is_final:
            return _subtract_runs(
                candidates, _merge_runs_by_document(union_by_name(resolved_dfs))
            )
        excerpts = _rebucket_excerpts(
            first_occurrences.filter(isnotnull("excerpt")), parser.length, anchor_thirds
        )


def _bucket_excerpts(
    doc_ids: pa.Array,
    doc_offsets: np.ndarray,
    texts: TextBatch,
    windows: Windows,
    length: int,
    anchor_thirds: int,
) -> Iterator[Columns]:
    """Yield one excerpt per run of windows that share an anchor, bucketed by the anchor's hash.

    ``anchor_thirds`` is the anchor width in thirds of the window length. ``doc_offsets`` holds the
    start offset of each text within its document.
    """
    for runs in split_by_anchor(
        texts, windows, length, max(1, anchor_thirds * length // 3)
    ):
        rows, starts, ends = runs.windows
        sizes = ends - starts + length - 1
        for chunk in split_by_budget(sizes, 4 * CHUNK_BYTES):
            yield {
                "bucket": runs.hashes[chunk],
                "doc_id": doc_ids.take(rows[chunk]),
                "start": doc_offsets[rows[chunk]] + starts[chunk],
                "excerpt": extract_spans(
                    runs.data, runs.firsts[chunk], sizes[chunk]
                ).to_arrow(),
            }


def _rebucket_excerpts(
    excerpts: DataFrame, length: int, anchor_thirds: int
) -> DataFrame:
    """Rebucket excerpts with a wider anchor to separate windows that are similar but not identical.

    Once excerpts are single windows, they are bucketed by SHA-256, so a skewed bucket contains only
    exact duplicates. Each further pass then reduces it to one excerpt per sub-bucket.
    """

    def bucket_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = TextBatch.of(batch["excerpt"])
        doc_offsets = batch["start"].to_numpy()
        return _bucket_excerpts(
            batch["doc_id"],
            doc_offsets,
            texts,
            Windows.of(texts, length),
            length,
            anchor_thirds,
        )

    if anchor_thirds <= 3:
        return map_batches(excerpts, bucket_batch, _EXCERPT_SCHEMA)
    return excerpts.drop("end").withColumn("bucket", xxhash64(sha2("excerpt", 256)))


def _deduplicate_buckets(
    excerpts: DataFrame, parser: PrefixFreeParser, max_bucket_size: int
) -> tuple[DataFrame, bool]:
    """Return the first occurrences per bucket or sub-bucket, and ``True`` if no bucket was salted.

    Rows from a salted bucket keep their ``excerpt``, since another sub-bucket may contain an
    earlier occurrence.
    """
    salt_counts = excerpts.groupBy("bucket").agg(
        ceil(F.count("*") / max_bucket_size).alias("parts")
    )
    skewed_buckets = settle(salt_counts.filter(col("parts") > 1))
    salt = pmod(xxhash64("doc_id", "start"), col("parts"))
    salted = lookup_join(excerpts, skewed_buckets, "bucket").withColumn(
        "bucket", xxhash64("bucket", salt)
    )
    first_occurrences = map_partitions(
        salted.repartition("bucket").sortWithinPartitions("bucket"),
        lambda batches: (
            _find_first_occurrences(batch, parser)
            for batch in _rebatch_by_bucket(batches)
        ),
        _FIRST_OCCURRENCE_SCHEMA,
    )
    return settle(first_occurrences), skewed_buckets.isEmpty()


def _prefilter_by_minimizer(documents: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that share their minimizer with at least one other run."""
    anchor_width = max(1, 2 * length // 5)

    def compute_minimizers(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk, texts in TextBatch.of(batch["text"]).slices(_PREFILTER_BYTES):
            all_windows = Windows.of(texts, length)
            if not all_windows.ends.any():
                continue
            run_batches = split_by_anchor(texts, all_windows, length, anchor_width)
            columns = zip(
                *((*run_batch.windows, run_batch.hashes) for run_batch in run_batches)
            )
            rows, starts, ends, keys = map(np.concatenate, columns)
            doc_ids = batch["doc_id"][chunk].to_numpy()[rows]
            # If a minimizer repeats within this chunk, only one row needs to be shuffled by its key.
            # The others get pseudorandom keys so that common passages do not skew a partition.
            key_ids = factorize(keys)
            is_first = changes(np.maximum.accumulate(key_ids))
            random_keys = mix64(mix64(doc_ids).view(np.int64) + starts).view(np.int64)
            yield {
                "key": np.where(is_first, keys, random_keys),
                "doc_id": doc_ids,
                "start": starts,
                "end": ends,
                "repeated": np.bincount(key_ids)[key_ids] > 1,
            }

    schema = "key bigint, doc_id bigint, start int, end int, repeated boolean"
    is_repeated = col("repeated") | (F.count("*").over(Window.partitionBy("key")) > 1)
    runs = map_batches(documents, compute_minimizers, schema)
    return runs.withColumn("repeated", is_repeated).filter("repeated")


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect disjoint runs into sorted ``starts`` and ``ends`` per document, merging adjacent runs."""
    starts = collect_list("start")
    ends = collect_list("end")
    return runs.groupBy("doc_id").agg(*_merged_run_boundaries(starts, ends))


def _merged_run_boundaries(starts: Column, ends: Column) -> list[Column]:
    return [
        sort_array(array_except(starts, ends)).alias("starts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    ]


def _subtract_runs(runs: DataFrame, excluded_runs: DataFrame) -> DataFrame:
    """Subtract ``excluded_runs`` from ``runs``, which must fully contain them."""
    gaps = excluded_runs.withColumnsRenamed(
        {"starts": "gap_starts", "ends": "gap_ends"}
    )
    starts = concat("starts", coalesce("gap_ends", array()))
    ends = concat("ends", coalesce("gap_starts", array()))
    remaining = runs.join(gaps, "doc_id", "left").select(
        "doc_id", *_merged_run_boundaries(starts, ends)
    )
    return remaining.filter(size("starts") > 0)


def _batch_to_windows(batch: pa.RecordBatch) -> Windows:
    run_counts = batch["starts"].value_lengths().fill_null(0).to_numpy()
    starts, ends = (
        np.int64(batch[name].flatten().to_numpy()) for name in ("starts", "ends")
    )
    return Windows(segment_ids(run_counts), starts, ends)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup bucket-sorted batches into small batches, splitting only at bucket boundaries."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offset = 0
        bucket_starts = np.flatnonzero(changes(batch["bucket"].to_numpy()))
        for boundary in bucket_starts[changes(bucket_starts // _SORT_BATCH_SIZE)][
            1:
        ].tolist():
            yield batch[offset:boundary]
            offset = boundary
        pending = [batch[offset:]]
    yield from pending


def _find_first_occurrences(
    excerpts: pa.RecordBatch, parser: PrefixFreeParser
) -> Columns:
    """Find the runs of windows that have no earlier duplicate within these excerpts."""
    # Excerpts cover disjoint runs, so after this sort the window indices follow corpus order.
    excerpts = excerpts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = TextBatch.of(excerpts["excerpt"])
    order = sort_windows(texts, parser)
    first_indices = np.sort(
        np.minimum.reduceat(order.suffix_array, np.flatnonzero(order.differs))
    )

    window_counts = texts.lengths - parser.length + 1
    rows = segment_ids(window_counts)[first_indices]
    offsets = concat_ranges(0, window_counts)[first_indices]
    run_starts = np.flatnonzero(
        changes(rows) | changes(offsets - np.arange(len(offsets)))
    )
    rows = rows[run_starts]
    offsets = offsets[run_starts]
    sizes = np.diff(run_starts, append=len(first_indices))
    starts = excerpts["start"].to_numpy()[rows] + offsets

    is_salted = excerpts["parts"].is_valid().to_numpy(zero_copy_only=False)[rows]
    unresolved = extract_spans(
        texts.data,
        texts.offsets[rows] + offsets,
        (sizes + parser.length - 1) * is_salted,
    )
    return {
        "doc_id": excerpts["doc_id"].take(rows),
        "start": starts,
        "end": starts + sizes,
        "excerpt": pc.if_else(is_salted, unresolved.to_arrow(), None),
    }


def _cut(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    for chunk, texts in TextBatch.of(batch["text"]).slices():
        rows, starts, ends = _batch_to_windows(batch[chunk])
        ends += length - 1
        is_span_start = changes(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        remove_mask = np.zeros(len(texts.data), bool)
        for start, end in zip(texts.offsets[rows] + starts, texts.offsets[rows] + ends):
            remove_mask[start:end] = True
        spans = pa.StructArray.from_arrays(
            [np.int32(starts), np.int32(ends)], ["start", "end"]
        )
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        yield {
            "doc_id": batch["doc_id"][chunk],
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": texts.without(remove_mask).to_arrow(),
        }
