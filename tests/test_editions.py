from collections.abc import Container, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from lendhall.jobs.history import restore_library
from lendhall.sources.editions import (
    IncompleteEditionError,
    finish_swap,
    new_edition,
    require_complete_edition,
)
from lendhall.sources.filesystem import HadoopPath

NAMES = ("a", "b", "c")


def publish(spark, folder: str, names: tuple[str, ...], text: str) -> None:
    with new_edition(spark, folder, NAMES) as staging_dir:
        for name in names:
            HadoopPath(spark, f"{staging_dir}/{name}/content").create_text(text)


@pytest.mark.parametrize("failing_move", range(5))
def test_failed_rename_leaves_previous_edition_intact(
    spark, tmp_path, monkeypatch, failing_move
):
    def read_contents() -> dict[str, str]:
        return {
            file.parent.name: file.read_text() for file in tmp_path.glob("*/content")
        }

    publish(spark, str(tmp_path), NAMES[:2], "old")
    original_rename = HadoopPath.rename
    rename_counter = count()

    def rename_or_fail(source: HadoopPath, destination: str) -> None:
        if next(rename_counter) == failing_move:
            raise OSError("failed on purpose")
        original_rename(source, destination)

    monkeypatch.setattr(HadoopPath, "rename", rename_or_fail)
    with pytest.raises(OSError, match="on purpose"):
        publish(spark, str(tmp_path), NAMES, "new")
    assert read_contents() == {"a": "old", "b": "old"}
    publish(spark, str(tmp_path), NAMES, "new")
    assert read_contents() == dict.fromkeys(NAMES, "new")


class SimulatedCrash(BaseException):
    """Simulates the process being killed, so no rollback runs."""


@contextmanager
def stopped_by(
    error: type[BaseException], failing_moves: Container[int]
) -> Iterator[None]:
    original_rename = HadoopPath.rename
    rename_counter = count()

    def rename_or_fail(source: HadoopPath, destination: str) -> None:
        if next(rename_counter) in failing_moves:
            raise error
        original_rename(source, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(HadoopPath, "rename", rename_or_fail)
        yield


def edition_in(folder: Path) -> dict[str, str]:
    return {file.parent.name: file.read_text() for file in folder.glob("*/content")}


@pytest.mark.parametrize("failing_move", range(5))
def test_finish_swap_recovers_from_writer_crash(spark, tmp_path, failing_move):
    folder = str(tmp_path)
    publish(spark, folder, NAMES, "old")
    with stopped_by(SimulatedCrash, [failing_move]):
        publish(spark, folder, NAMES[1:], "new")
    with pytest.raises(IncompleteEditionError):
        require_complete_edition(spark, folder)

    finish_swap(spark, folder)
    require_complete_edition(spark, folder)
    assert edition_in(tmp_path) == dict.fromkeys(NAMES[1:], "new")
    assert [*map(edition_in, tmp_path.glob("_superseded/*"))] == [
        dict.fromkeys(NAMES, "old")
    ]

    publish(spark, folder, NAMES, "newer")
    finish_swap(spark, folder)
    assert edition_in(tmp_path) == dict.fromkeys(NAMES, "newer")


def test_failed_rerun_after_storage_outage_leaves_complete_edition(spark, tmp_path):
    folder = str(tmp_path)
    publish(spark, folder, NAMES, "old")
    with stopped_by(OSError, range(4, 100)):
        publish(spark, folder, NAMES, "new")
    with stopped_by(SimulatedCrash, [1]):
        finish_swap(spark, folder)
    with pytest.raises(ValueError), new_edition(spark, folder, NAMES):
        raise ValueError
    assert edition_in(tmp_path) == dict.fromkeys(NAMES, "new")


def test_partially_written_staging_output_is_never_published(spark, tmp_path):
    publish(spark, str(tmp_path), NAMES, "old")
    HadoopPath(spark, f"{tmp_path}/_staging-0/a/content").create_text("half")
    require_complete_edition(spark, str(tmp_path))
    finish_swap(spark, str(tmp_path))
    assert edition_in(tmp_path) == dict.fromkeys(NAMES, "old")


def test_restore_library_rejects_partially_published_history(spark, tmp_path):
    with stopped_by(SimulatedCrash, [1]):
        publish(spark, str(tmp_path), NAMES, "new")
    with pytest.raises(IncompleteEditionError):
        restore_library(spark, str(tmp_path), seq=1)
