"""Apply batches of requests to a snapshot folder with exactly-once semantics.

Each feed has a journal: a table of outcomes committed in the same snapshot as the changes it
describes. A request in the journal is never reprocessed. This makes both batch and streaming jobs
idempotent under reruns, resumed runs, duplicate batches and redelivered rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendhall.functions.requests import is_accepted
from lendhall.library import Append
from lendhall.plans.joins import (
    fits_broadcast,
    lookup_join,
    filter_by_request_keys,
    coalesce_if_tiny,
)
from lendhall.plans.parallel import for_each, run_concurrently
from lendhall.plans.scratch import materialize, scratch_scope
from lendhall.sources.snapshots import Snapshot, Writes


@dataclass(frozen=True)
class Batch:
    """The unprocessed requests of one feed, with their minimum and maximum ``seq``."""

    requests: DataFrame
    span: tuple[int, int] | None

    @classmethod
    def of(cls, requests: DataFrame) -> "Batch":
        min_seq, max_seq = (
            coalesce_if_tiny(requests.select("seq"))
            .agg(F.min("seq"), F.max("seq"))
            .first()
        )
        return (
            cls(requests.limit(0), None)
            if min_seq is None
            else cls(requests, (min_seq, max_seq))
        )


@dataclass(frozen=True)
class Journal:
    """The persisted request outcomes of one feed.

    Attributes:
        table: The table that stores every outcome.
        quarantine: The table that also stores rejected requests so they can be corrected.
        key: The columns that form the idempotency key of a request.
    """

    table: str
    quarantine: str | None = None
    key: tuple[str, ...] = ("seq",)

    def read(self, snapshot: Snapshot) -> DataFrame | None:
        """Return all recorded outcomes, or None before the first batch."""
        return snapshot.get(self.table)

    def unseen(self, snapshot: Snapshot, requests: DataFrame) -> Batch:
        """Return the requests that have no recorded outcome yet.

        Requests above the high-water mark are new and need no lookup. The keys of the rest, usually
        a few redelivered rows, are used to filter a scan of the outcomes in their ``seq`` range.
        """
        batch = Batch.of(requests)
        high_water_mark = snapshot.reached.get(self.table)
        if (
            batch.span is None
            or high_water_mark is None
            or batch.span[0] > high_water_mark
        ):
            return batch
        overlap = Batch.of(
            materialize(requests.filter(col("seq") <= high_water_mark).select("seq"))
        )
        outcomes = (
            self.read(snapshot)
            .filter(col("seq").between(*overlap.span))
            .select(*self.key)
        )
        processed_keys = materialize(
            filter_by_request_keys(outcomes, overlap.requests, "seq")
        )
        return Batch.of(
            materialize(lookup_join(requests, processed_keys, self.key, "left_anti"))
        )

    def owed_to(
        self, requests: DataFrame, rows: DataFrame, before: Snapshot
    ) -> DataFrame:
        """Filter ``rows`` of the journal, or a table appended with it, to those from ``requests``.

        ``before`` is the snapshot that the requests were applied to.
        """
        if self.table not in before.tables:
            return rows
        return lookup_join(rows, requests.select(*self.key), self.key, "left_semi")

    def outcomes(
        self, requests: DataFrame, before: Snapshot, after: Snapshot
    ) -> DataFrame:
        """Return the outcomes of these requests, whether processed in this run or an earlier one."""
        return self.owed_to(requests, self.read(after), before)

    def entries(self, outcomes: DataFrame) -> Writes:
        """Build the writes that record a batch's outcomes."""
        writes = {self.table: Append(outcomes)}
        if self.quarantine:
            writes[self.quarantine] = Append(outcomes.filter(~is_accepted()))
        return writes


@dataclass(frozen=True)
class BatchResult:
    """The result of processing a batch: per-feed outcomes, other writes and last assigned IDs."""

    outcomes: Sequence[DataFrame]
    writes: Writes
    last_ids: Mapping[str, int] = field(default_factory=dict)


def post(
    snapshot: Snapshot,
    feeds: Mapping[Journal, DataFrame],
    process_batch: Callable[..., BatchResult],
    merge_targets: Sequence[str] = (),
) -> Snapshot:
    """Call ``process_batch`` with each feed's new requests and publish the result as one snapshot.

    The snapshot's label records the processed ``seq`` ranges. If there are no new requests, nothing
    is published, except that the first run always creates its tables.

    Args:
        merge_targets: Library tables that ``process_batch`` will merge into. If a small batch is
            the first to modify one, the table is copied from the origin while the batch is processed.
    """
    with scratch_scope(snapshot.spark):
        batches = for_each(
            snapshot.spark,
            feeds,
            lambda journal: journal.unseen(snapshot, feeds[journal]),
        )
        seq_ranges = {
            journal.table: batch.span
            for journal, batch in batches.items()
            if batch.span
        }
        if not seq_ranges and all(
            journal.table in snapshot.tables for journal in feeds
        ):
            return snapshot

        process_all = partial(
            process_batch, *(batch.requests for batch in batches.values())
        )
        if set(merge_targets) - set(snapshot.tables) and all(
            map(fits_broadcast, feeds.values())
        ):
            copy_tables = partial(snapshot.with_own_copies, merge_targets)
            result, snapshot = run_concurrently(
                snapshot.spark, process_all, copy_tables
            )
        else:
            result = process_all()
        writes = dict(result.writes)
        for journal, outcomes in zip(feeds, result.outcomes, strict=True):
            writes.update(journal.entries(outcomes))
        label = ", ".join(
            f"{name} {min_seq}..{max_seq}"
            for name, (min_seq, max_seq) in seq_ranges.items()
        )
        high_water_marks = {
            name: max(max_seq, snapshot.reached.get(name, max_seq))
            for name, (_, max_seq) in seq_ranges.items()
        }
        return snapshot.publish(
            label or "no requests", writes, result.last_ids, high_water_marks
        )
