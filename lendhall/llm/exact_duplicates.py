"""Exact deduplication using content-defined chunking.

Chunk boundaries depend only on content, so identical texts produce identical chunks. Each distinct
chunk gets an identifier that is verified against its bytes, and a text's recipe is the ordered list
of its chunk identifiers. Two texts are equal if and only if their recipes are equal.

Full texts are never shuffled. Chunks are shuffled once, after map-side deduplication; all other
steps operate on recipes, which are about 1% of the size.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
)

from lendhall.llm.arrays import segment_ids, concat_ranges
from lendhall.llm.corpus import deduplicate_by_id
from lendhall.llm.tasks import Columns, map_batches, settle
from lendhall.llm.texts import TextBatch, rolling_hashes
from lendhall.plans.joins import lookup_join

# Rolling hash window: the number of preceding bytes that determine a candidate chunk boundary.
WINDOW_BYTES = 16


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about ``shortest + spacing`` bytes, capped at ``longest``."""

    shortest: int = 512
    spacing: int = 1536
    longest: int = 16384
    fingerprint_bits: int = 63

    def __post_init__(self) -> None:
        if not WINDOW_BYTES <= self.shortest <= self.longest:
            raise ValueError(f"shortest must lie between {WINDOW_BYTES} and longest")

    def chunks(self, documents: DataFrame) -> DataFrame:
        """Split each normalised text into chunks. An empty text produces one empty chunk."""
        schema = "doc_id bigint, position int, fingerprint bigint, content binary, digest binary"
        return map_batches(documents, self._cut, schema)

    def _cut(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice, raw_texts in TextBatch.of(batch["text"]).slices():
            texts = raw_texts.squeezed()
            starts = list(self._chunk_starts(texts))
            chunk_counts = np.array([len(text_starts) for text_starts in starts])
            chunks = TextBatch(
                texts.data, np.append(np.concatenate(starts), len(texts.data))
            )
            unused_bits = 64 - self.fingerprint_bits
            digests = pa.array([hashlib.sha256(text).digest() for text in texts])
            yield {
                "doc_id": batch["doc_id"][row_slice].take(segment_ids(chunk_counts)),
                "position": concat_ranges(0, chunk_counts),
                "fingerprint": [
                    xxhash.xxh3_64_intdigest(chunk) >> unused_bits for chunk in chunks
                ],
                "content": chunks.to_arrow(),
                "digest": digests.take(segment_ids(chunk_counts)),
            }

    def _chunk_starts(self, texts: TextBatch) -> Iterator[list[int]]:
        hashes = rolling_hashes(texts.data, WINDOW_BYTES)
        candidates = np.flatnonzero(hashes < 2**32 // self.spacing) + WINDOW_BYTES
        candidates_by_text = np.split(
            candidates, np.searchsorted(candidates, texts.offsets[1:-1])
        )
        offsets = texts.offsets.tolist()
        for start, end, boundaries in zip(offsets, offsets[1:], candidates_by_text):
            starts = [start]
            for boundary in (*boundaries.tolist(), end):
                starts.extend(range(starts[-1] + self.longest, boundary, self.longest))
                if boundary < end and boundary - starts[-1] >= self.shortest:
                    starts.append(boundary)
            yield starts


def build_chunk_recipes(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id``, ``recipe`` and ``text_sha256`` for each document's normalised text.

    A chunk identifier is a (fingerprint, variant) pair. Chunks with the same fingerprint are
    compared byte by byte; on a hash collision, each distinct content gets its own variant number.
    """
    chunks = chunker.chunks(deduplicate_by_id(documents.select("doc_id", "text")))
    contents = chunks.groupBy("fingerprint").agg(
        collect_set("content").alias("contents")
    )
    variants = contents.filter(size("contents") > 1).select(
        "fingerprint", posexplode(sort_array("contents")).alias("variant", "content")
    )
    verified = lookup_join(chunks, settle(variants), ["fingerprint", "content"]).fillna(
        {"variant": 0}
    )
    recipe_entry = struct(
        "position", struct("fingerprint", "variant").alias("identifier")
    )
    return (
        verified.groupBy("doc_id", "digest")
        .agg(sort_array(collect_list(recipe_entry))["identifier"].alias("recipe"))
        .select("doc_id", "recipe", lower(F.hex("digest")).alias("text_sha256"))
    )


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Group texts that are identical after collapsing each run of whitespace to a single space.

    Reads ``doc_id`` and ``text`` and ignores other columns. Null texts are treated as empty, and
    empty texts are duplicates of each other. Texts are compared in full regardless of length. Rows
    with a null id are dropped, and the rest are deduplicated by id. Empty input gives empty output.

    Returns:
        One row per document: ``doc_id``, ``keep_id`` (the lowest id with that text),
        ``group_size``, ``kept`` and ``text_sha256``.
    """
    recipes = settle(build_chunk_recipes(documents, chunker))
    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(recipes, groups.filter(col("group_size") > 1), "recipe").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )
