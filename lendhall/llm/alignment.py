"""Align the tokens of two tokenizers and score each link by its frequency in the corpus.

1. Each task links its documents' tokens. Whenever its buffer fills up, it spills the (pair,
   document) records, radix-partitioned by B id, as compressed runs to a table in the shared folder.
2. Each partition's runs go through a multi-pass k-way heap merge with bounded fan-in. The final
   pass sees all pairs for a B id consecutively, so it can determine their maximum count.
3. The counts are propagated back through the merge passes to the original runs, whose records are
   used to aggregate them per document.

Even a pair that accounts for a third of all links is only one entry per run, so there are no hot keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from lendhall.llm import spill_runs
from lendhall.llm.arrays import lengths_to_offsets, segment_ids
from lendhall.llm.tasks import (
    Columns,
    map_partitions,
    repartition_small_input,
    settle,
    materialize_and_clean_up,
)
from lendhall.llm.texts import ROW_BYTES, TextBatch
from lendhall.llm.token_bytes import TokenizerFile
from lendhall.llm.token_links import TokenLinker, TokenLinks

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUM_COLUMNS = ("n_best", "count_sum")
_VERDICT_SCHEMA = "partition int, source bigint, verdicts binary"


@dataclass(frozen=True)
class GroupsColumn:
    """Name, type and builder of the output column that holds each document's token groups."""

    name: str
    data_type: str
    build: Callable[[TokenLinks], pa.Array]


def _build_group_ids(links: TokenLinks) -> pa.Array:
    id_lists = [
        pa.ListArray.from_arrays(lengths_to_offsets(n), np.int32(ids))
        for ids, n in links.sides()
    ]
    group_offsets = lengths_to_offsets(links.count(links.ends_a & links.ends_b))
    return pa.ListArray.from_arrays(
        group_offsets, pa.StructArray.from_arrays(id_lists, ["a", "b"])
    )


def _build_group_digests(links: TokenLinks) -> pa.Array:
    return pa.array(
        sha256(text).hexdigest() if text else "" for text in links.notation()
    )


GROUP_IDS = GroupsColumn(
    "groups", "array<struct<a: array<int>, b: array<int>>>", _build_group_ids
)
# SHA-256 of ``TokenLinks.notation``, or an empty string for a document with no tokens.
GROUP_DIGESTS = GroupsColumn("groups_sha256", "string", _build_group_digests)


def align_tokenizers(
    documents: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    groups_column: GroupsColumn = GROUP_IDS,
    spill_links: int = 2**22,
    fan_in: int = 128,
) -> DataFrame:
    """Encode each ``text``, prefixed with a space, with both tokenizers and link overlapping tokens.

    Every row is treated as a document, including duplicates and rows with a null ``doc_id``. Other
    columns are ignored. A text that is null or empty, or that does not round-trip byte for byte
    through both tokenizers, has no tokens and gets zero counts. Texts are never truncated. Empty
    input produces an empty result.

    Args:
        spill_links: Approximate number of links a task buffers before spilling.
        fan_in: Approximate number of runs merged at a time. Neither setting affects the result.

    Returns:
        One row per input row with ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups``,
        where a group ends at each token boundary shared by both tokenizers; ``n_links``;
        ``n_best``, the number of links whose id pair is the most frequent in the corpus for its
        B id, ties included; ``count_sum``, the sum of the corpus-wide pair counts over the
        document's links; and the column described by ``groups_column``.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")

    def align() -> DataFrame:
        spilled = settle(
            _spill_links(documents, a, b, groups_column, spill_links), "uncompressed"
        )
        runs = spilled.filter(isnotnull("run.partition")).select("source", "run.*")
        doc_rows = spilled.filter(isnotnull("document.row")).select(
            "source", "document.*"
        )
        num_spills = doc_rows.filter(col("row") == 0).count()
        verdicts = _compute_verdicts(runs.drop("records"), num_spills, fan_in)
        by_spill = (
            runs.drop("pairs").groupBy("source").cogroup(verdicts.groupBy("source"))
        )
        schema = "source bigint, row int, n_best bigint, count_sum bigint"
        joined = doc_rows.join(
            by_spill.applyInArrow(_sum_by_document, schema), ["source", "row"], "left"
        )
        return joined.fillna(0, list(_SUM_COLUMNS)).select(
            "doc_id", *_SIZE_COLUMNS, *_SUM_COLUMNS, groups_column.name
        )

    return materialize_and_clean_up(documents.sparkSession, align)


@lru_cache(maxsize=1)
def _load_linker(a: TokenizerFile, b: TokenizerFile) -> TokenLinker:
    return TokenLinker(a.load(), b.load())


def _spill_links(
    documents: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    groups_column: GroupsColumn,
    spill_threshold: int,
) -> DataFrame:
    """Link tokens and return ``document`` and ``run`` rows, each with its spill id in ``source``."""
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast((a, b))
    # Each document also counts toward the threshold, so its row number always fits in a record.
    spill_threshold = min(
        spill_threshold, ROW_BYTES * 2 ** (spill_runs.DOCUMENT_BITS - 1)
    )

    def link_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, TokenLinks]]:
        for batch in batches:
            linker = _load_linker(*broadcast_tokenizers.value)
            for rows, texts in TextBatch.of(batch["text"]).slices():
                yield batch["doc_id"][rows], linker.link(texts)

    def build_columns(spill_id: int, name: str, values: pa.Array) -> Columns:
        null_columns = dict.fromkeys(("document", "run"), pa.nulls(len(values)))
        return {"source": np.full(len(values), spill_id), **null_columns, name: values}

    def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = link_batches(batches)
        for spill_id in count(TaskContext.get().partitionId() << 32):
            buffer, num_rows = [], 0
            for doc_ids, links in slices:
                yield build_columns(
                    spill_id,
                    "document",
                    _build_document_structs(doc_ids, num_rows, links, groups_column),
                )
                row_ids = num_rows + segment_ids(np.diff(links.offsets))
                buffer.append(spill_runs.encode_record_keys(links.b, links.a, row_ids))
                num_rows += len(doc_ids)
                if sum(map(len, buffer)) + ROW_BYTES * num_rows >= spill_threshold:
                    break
            if not num_rows:
                return
            buffer = np.concatenate(buffer)
            runs = [run._asdict() for run in spill_runs.build_sorted_runs(buffer)]
            yield build_columns(spill_id, "run", pa.array(runs))

    size_fields = ", ".join(f"{name}: bigint" for name in _SIZE_COLUMNS)
    schema = (
        f"source bigint, document struct<doc_id: bigint, row: int, {size_fields},"
        f" {groups_column.name}: {groups_column.data_type}>,"
        " run struct<partition: int, pairs: binary, records: binary>"
    )
    return map_partitions(
        repartition_small_input(documents.select("doc_id", "text")),
        spill_partition,
        schema,
    )


def _build_document_structs(
    doc_ids: pa.Array, first_row: int, links: TokenLinks, groups_column: GroupsColumn
) -> pa.Array:
    end_masks = (links.ends_a, links.ends_b, links.ends_a & links.ends_b)
    sizes = (*map(links.count, end_masks), np.diff(links.offsets))
    return pa.StructArray.from_arrays(
        [
            doc_ids,
            first_row + np.arange(len(doc_ids)),
            *sizes,
            groups_column.build(links),
        ],
        ["doc_id", "row", *_SIZE_COLUMNS, groups_column.name],
    )


def _compute_verdicts(runs: DataFrame, num_sources: int, fan_in: int) -> DataFrame:
    """Merge runs recursively to compute ``verdicts`` for their ``pairs``. ``num_sources`` is approximate."""

    def merge_runs(group: pa.Table) -> pa.Table:
        merged = spill_runs.serialize_merged_run(
            spill_runs.merge(group["pairs"].to_pylist())
        )
        columns = [group["partition"][:1], group["parent"][:1], [merged]]
        return pa.table(columns, ["partition", "source", "pairs"])

    def propagate_verdicts(
        group: pa.Table, parent_verdicts: pa.Table | None
    ) -> pa.Table:
        merged = spill_runs.merge(group["pairs"].to_pylist())
        if parent_verdicts is None:
            with_verdicts = spill_runs.with_verdicts(merged)
        else:
            with_verdicts = zip(
                merged,
                spill_runs.decompress_ints(
                    parent_verdicts["verdicts"][0].as_py()
                ).tolist(),
            )
        run_verdicts = pa.array(
            spill_runs.split_verdicts_by_run(with_verdicts, len(group))
        )
        return group.select(["partition", "source"]).append_column(
            "verdicts", run_verdicts
        )

    num_parents = math.ceil(num_sources / fan_in)
    parent_id = pmod(xxhash64("source"), lit(max(num_parents, 1)))
    # Compressed runs are small but expensive to process, so AQE must not coalesce these partitions.
    num_tasks = max(num_parents, runs.sparkSession.sparkContext.defaultParallelism)
    repartitioned = runs.withColumn("parent", parent_id).repartition(
        num_tasks, "partition", "parent"
    )
    grouped = repartitioned.groupBy("partition", "parent")
    if num_parents <= 1:
        return settle(
            grouped.applyInArrow(
                lambda group: propagate_verdicts(group, None), _VERDICT_SCHEMA
            )
        )
    merged = settle(
        grouped.applyInArrow(merge_runs, "partition int, source bigint, pairs binary")
    )
    parent_verdicts = _compute_verdicts(merged, num_parents, fan_in).repartition(
        num_tasks, "partition", "source"
    )
    cogrouped = grouped.cogroup(parent_verdicts.groupBy("partition", "source"))
    return settle(cogrouped.applyInArrow(propagate_verdicts, _VERDICT_SCHEMA))


def _sum_by_document(runs: pa.Table, judged: pa.Table) -> pa.Table:
    """Sum the contributions of one spill's runs per document."""
    columns = (
        runs.sort_by("partition")["records"],
        judged.sort_by("partition")["verdicts"],
    )
    totals = np.zeros((len(_SUM_COLUMNS), 0), np.int64)
    for records, verdicts in zip(*columns, strict=True):
        row_ids, *contributions = spill_runs.compute_contributions(
            records.as_py(), verdicts.as_py()
        )
        if (pad_width := row_ids.max() + 1 - totals.shape[1]) > 0:
            totals = np.pad(totals, ((0, 0), (0, pad_width)))
        for total, contribution in zip(totals, contributions):
            np.add.at(total, row_ids, contribution)
    row_ids = np.arange(totals.shape[1], dtype=np.int32)
    spill_ids = pa.repeat(runs["source"][0], len(row_ids))
    return pa.table([spill_ids, row_ids, *totals], ["source", "row", *_SUM_COLUMNS])
