"""Validation that a streaming checkpoint belongs to a given job and target library.

Spark's checkpoint lists the files that were read, but not which job read them or where their
requests were written. Reusing it with another job, or with a library that no longer contains those
requests, would silently skip them. A receipt with that metadata is therefore stored alongside it.
The receipt is validated before every start, and again whenever a running stream detects that
another job has written to its library.
"""

import json
import re
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import SparkSession

from lendhall.sources.filesystem import HadoopPath
from lendhall.sources.snapshots import IncompleteSnapshotError, Snapshot, open_snapshot


class CheckpointMismatchError(Exception):
    """The checkpoint lists files that this job has not applied to this library."""


@dataclass(frozen=True)
class Receipt:
    """A record that snapshot ``version`` of a library contains all input read by ``job``.

    The fingerprint hashes the names of the snapshot's data folders rather than their full paths,
    so the library can be moved.
    """

    job: str
    version: int = 0
    fingerprint: str = ""

    @classmethod
    def of(cls, job: str, snapshot: Snapshot) -> "Receipt":
        parts = (
            part for t in snapshot.tables.values() for part in (*t.parts, *t.patches)
        )
        names = sorted(part.rpartition("/")[2] for part in parts)
        return cls(job, snapshot.version, sha256(" ".join(names).encode()).hexdigest())

    def holds_for(self, snapshot: Snapshot) -> bool:
        """Return whether ``snapshot`` is the one on this receipt or a descendant of it."""
        if not self.version:
            return True
        if not snapshot.replaced_at <= self.version <= snapshot.version:
            return False
        if snapshot.version > self.version:
            try:
                snapshot = open_snapshot(snapshot.spark, snapshot.folder, self.version)
            except IncompleteSnapshotError:
                return False
        return self == Receipt.of(self.job, snapshot)


class Checkpoint:
    """Manages the receipts in a checkpoint folder for one run of ``job``."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self.folder = folder
        self._spark, self._job = spark, job
        names = HadoopPath(spark, f"{folder}/receipts").names()
        receipt_numbers = (
            int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name)
        )
        self._number = self._inherited = max(receipt_numbers, default=0)

    def receipt(self) -> Receipt:
        """Read the latest receipt. The checkpoint must already have been claimed."""
        return Receipt(**json.loads(self._file(self._number).read_text()))

    def objection(self, snapshot: Snapshot) -> str | None:
        """Return why the job cannot resume from this checkpoint with ``snapshot``, or None."""
        if not self._number:
            offset_files = HadoopPath(self._spark, f"{self.folder}/offsets").names()
            return (
                "has been used, and does not say by which job" if offset_files else None
            )
        receipt = self.receipt()
        if receipt.job != self._job:
            return f"belongs to the job {receipt.job}"
        if not receipt.holds_for(snapshot):
            return f"has fed a library that {snapshot.folder} does not follow on from"
        return None

    def claim(self, snapshot: Snapshot, adopt: bool = False) -> None:
        """Ensure that this job owns the checkpoint. With ``adopt``, take it over on a mismatch.

        Raises:
            CheckpointMismatchError: Validation failed and ``adopt`` is False. Nothing is modified.
        """
        mismatch_reason = self.objection(snapshot)
        if mismatch_reason and not adopt:
            raise CheckpointMismatchError(
                f"{self.folder} {mismatch_reason}. Give {self._job} a new checkpoint to read its whole"
                " feed again, or adopt this one to skip the files that it has read."
            )
        if mismatch_reason:
            self.record(snapshot)
        elif not self._number:
            self._write(Receipt(self._job))

    def record(self, snapshot: Snapshot) -> None:
        """Record that ``snapshot`` contains all input read. Spark commits the batch after this."""
        self._write(Receipt.of(self._job, snapshot))

    def _write(self, receipt: Receipt) -> None:
        self._file(self._number + 1).create_text(json.dumps(asdict(receipt)))
        if self._number > self._inherited:
            self._file(self._number).remove()
        self._number += 1

    def _file(self, receipt_number: int) -> HadoopPath:
        return HadoopPath(
            self._spark, f"{self.folder}/receipts/{receipt_number:08d}.json"
        )
