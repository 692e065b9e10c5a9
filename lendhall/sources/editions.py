"""Publish outputs at fixed paths for consumers that are not snapshot-aware.

An edition (one run's outputs) is written to a staging folder and then swapped in, with one rename
per output. The swap plan is saved with the staged outputs before the first rename. If the process
stops at any point, the folder holds either a complete edition or all it needs to finish the new one.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from lendhall.sources.filesystem import HadoopPath

_STAGING_PREFIX = "_staging-"
_SWAP_PLAN_FILE = "_swap.json"


class IncompleteEditionError(Exception):
    """Raised when some of a folder's outputs are missing because a swap is incomplete."""


@dataclass(frozen=True)
class _Swap:
    """A plan to replace the ``earlier`` outputs with those ``written`` for ``edition``."""

    spark: SparkSession
    folder: str
    edition: str
    earlier: Sequence[str]
    written: Sequence[str]

    @property
    def staging(self) -> str:
        return f"{self.folder}/{_STAGING_PREFIX}{self.edition}"

    @property
    def superseded(self) -> str:
        return f"{self.folder}/_superseded/{self.edition}"

    def moves_left(self) -> list[tuple[str, str]]:
        """Return the pending moves as (source, target) pairs, in execution order."""
        staged = set(self.written).intersection(
            HadoopPath(self.spark, self.staging).names()
        )
        if not staged:
            return []
        unarchived = set(self.earlier).difference(
            HadoopPath(self.spark, self.superseded).names()
        )
        # Once a new output is in place, all old ones were archived, even if no longer in the archive.
        to_archive = sorted(unarchived) if len(staged) == len(self.written) else []
        return [
            *(
                (f"{self.folder}/{name}", f"{self.superseded}/{name}")
                for name in to_archive
            ),
            *(
                (f"{self.staging}/{name}", f"{self.folder}/{name}")
                for name in sorted(staged)
            ),
        ]

    def make_moves(self) -> Iterator[tuple[str, str]]:
        """Execute the pending moves, yielding each one after it completes."""
        if self.earlier:
            HadoopPath(self.spark, self.superseded).make_folder()
        for source, target in self.moves_left():
            HadoopPath(self.spark, source).rename(target)
            yield source, target


@contextmanager
def new_edition(
    spark: SparkSession, folder: str, names: Collection[str]
) -> Iterator[str]:
    """Yield a staging folder, then publish its contents to ``folder`` on exit.

    Existing outputs listed in ``names`` are first moved to ``_superseded``, so outputs of different
    runs are never mixed. Previous outputs are never deleted, and are left untouched if the ``with``
    block fails. If a move fails, the swap is rolled back. If the rollback also fails, or the process
    dies, the next run or :func:`finish_swap` completes the new edition.

    Assumes a single writer at a time.
    """
    finish_swap(spark, folder)
    edition_id = uuid4().hex
    staging_dir = f"{folder}/{_STAGING_PREFIX}{edition_id}"
    plan_file = HadoopPath(spark, f"{staging_dir}/{_SWAP_PLAN_FILE}")
    try:
        yield staging_dir
        existing_names = sorted(
            set(names).intersection(HadoopPath(spark, folder).names())
        )
        staged_names = HadoopPath(spark, staging_dir).names()
        plan_file.create_text(
            json.dumps({"earlier": existing_names, "written": staged_names})
        )
        _swap_or_rollback(
            _Swap(spark, folder, edition_id, existing_names, staged_names), plan_file
        )
    finally:
        if not plan_file.exists():
            HadoopPath(spark, staging_dir).remove()


def finish_swap(spark: SparkSession, folder: str) -> None:
    """Complete any swap left unfinished by an interrupted writer."""
    for swap in _find_pending_swaps(spark, folder):
        list(swap.make_moves())


def require_complete_edition(spark: SparkSession, folder: str) -> None:
    """Check that none of the folder's outputs are missing because of an incomplete swap.

    Raises:
        IncompleteEditionError: A swap is in progress or was interrupted.
    """
    if _find_pending_swaps(spark, folder):
        raise IncompleteEditionError(
            f"{folder} is between two editions. If the job that writes it has stopped,"
            " run it again or call finish_swap."
        )


def _swap_or_rollback(swap: _Swap, plan_file: HadoopPath) -> None:
    """Execute the swap, rolling back on failure. Delete the plan once either edition is complete."""
    completed_moves = []
    try:
        for move in swap.make_moves():
            completed_moves.append(move)
    except Exception:
        for source, target in reversed(completed_moves):
            HadoopPath(swap.spark, target).rename(source)
        plan_file.remove()
        raise
    plan_file.remove()


def _find_pending_swaps(spark: SparkSession, folder: str) -> list[_Swap]:
    swaps = []
    for name in HadoopPath(spark, folder).names():
        if name.startswith(_STAGING_PREFIX):
            plan_file = HadoopPath(spark, f"{folder}/{name}/{_SWAP_PLAN_FILE}")
            if plan_file.exists():
                edition_id = name.removeprefix(_STAGING_PREFIX)
                swaps.append(
                    _Swap(
                        spark, folder, edition_id, **json.loads(plan_file.read_text())
                    )
                )
    return [swap for swap in swaps if swap.moves_left()]
