import pytest
from pyspark.sql.functions import raise_error

from lendhall import Append, Library, Merge, open_library, save_library
from lendhall.jobs import desk, reports, streams
from lendhall.jobs.streams import StreamOptions
from lendhall.operators.reports import FIXED_REPORTS
from lendhall.sources import snapshots
from lendhall.sources.editions import new_edition
from lendhall.sources.snapshots import (
    IncompleteSnapshotError,
    open_snapshot,
    resume_snapshot,
    list_versions,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    create_library,
    sample_data_path,
    collect_tuples,
    write_data_folder,
)

GENRES = [(1, ""), (2, None), (7, "Ода ")]


def create_failing_library(spark) -> Library:
    books = create_df(spark, "books", [(1, "А")]).repartition(1)
    books = books.withColumn("title", raise_error("stopped halfway").cast("string"))
    return Library.of(
        spark, genres=create_df(spark, "genres", [(9, "Новый")]), books=books
    )


def test_rejects_unknown_table(spark):
    with pytest.raises(ValueError, match="shelves"):
        Library.of(spark, shelves=spark.range(1))


def test_failed_save_leaves_library_unchanged(spark, tmp_path):
    library_dir = str(tmp_path)
    with pytest.raises(Exception, match="stopped halfway"):
        save_library(create_failing_library(spark), library_dir)
    with pytest.raises(IncompleteSnapshotError):
        open_library(spark, library_dir)

    save_library(create_library(spark, genres=GENRES), library_dir)
    with pytest.raises(Exception, match="stopped halfway"):
        save_library(create_failing_library(spark), library_dir)
    assert list_versions(spark, library_dir) == [1]
    assert_same_rows(open_library(spark, library_dir).genres, GENRES)
    assert open_snapshot(spark, library_dir).last_ids["genres"] == 7


def test_all_versions_are_readable_after_moving_directory(spark, tmp_path):
    save_library(create_library(spark, genres=GENRES), str(tmp_path / "here"))
    save_library(create_library(spark, genres=GENRES[:1]), str(tmp_path / "here"))
    moved_dir = str((tmp_path / "here").rename(tmp_path / "there"))
    assert_same_rows(open_library(spark, moved_dir).genres, GENRES[:1])
    assert_same_rows(open_library(spark, moved_dir, version=1).genres, GENRES)
    with pytest.raises(IncompleteSnapshotError):
        open_library(spark, moved_dir, version=3)


def test_initializing_from_saved_library_leaves_source_unchanged(spark, tmp_path):
    source_dir = str(tmp_path / "origin")
    target_dir = str(tmp_path / "trial")
    delete_edit = Merge(["genre_id"], removed=create_df(spark, "genres", [(7,)]))
    save_library(create_library(spark, genres=GENRES), source_dir).publish(
        "remove", {"genres": delete_edit}
    )
    base_snapshot = resume_snapshot(spark, target_dir, source_dir)
    assert base_snapshot.library.last_ids("genres") == {"genres": 7}
    base_snapshot.publish(
        "restore",
        {"genres": Merge(["genre_id"], create_df(spark, "genres", [(7, "Сага")]))},
    )
    assert_same_rows(open_library(spark, target_dir).genres, [*GENRES[:2], (7, "Сага")])
    assert_same_rows(open_library(spark, source_dir).genres, GENRES[:2])


def test_conflicting_write_fails_instead_of_overwriting(spark, tmp_path):
    base_snapshot = resume_snapshot(spark, str(tmp_path))
    base_snapshot.publish("first", {"genres": create_df(spark, "genres", GENRES)})
    with pytest.raises(FileExistsError):
        base_snapshot.publish("second", {"genres": create_df(spark, "genres", [])})
    assert open_snapshot(spark, str(tmp_path)).label == "first"


@pytest.mark.parametrize("patch_share", [0, 1000])
def test_compaction_preserves_appends_and_merges(
    spark, tmp_path, monkeypatch, patch_share
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 2)
    monkeypatch.setattr(snapshots, "MAX_PATCH_BYTES", 0)
    monkeypatch.setattr(snapshots, "MAX_PATCH_SHARE", patch_share)
    snapshot, expected = resume_snapshot(spark, str(tmp_path)), {}
    for step in range(5):
        inserts = {100 + step: "added"}
        upserts = {0: f"step {step}", 1 + step % 2: "back again"}
        deleted_keys = [2 - step % 2, 98 + step]
        merge_edit = Merge(
            ["genre_id"],
            create_df(spark, "genres", upserts.items()),
            create_df(spark, "genres", [(key,) for key in deleted_keys]),
        )
        snapshot = snapshot.publish(
            "append", {"genres": Append(create_df(spark, "genres", inserts.items()))}
        )
        snapshot = snapshot.publish("merge", {"genres": merge_edit})
        expected = {
            k: v
            for k, v in (expected | inserts | upserts).items()
            if k not in deleted_keys
        }

        table = open_snapshot(spark, str(tmp_path)).tables["genres"]
        assert len(table.parts) <= 2 and len(table.patches) <= 2
        assert_same_rows(open_library(spark, str(tmp_path)).genres, expected.items())


def test_resaving_version_in_place_preserves_its_journals(spark, tmp_path):
    partial_data_dir = write_data_folder(tmp_path / "first", reader_requests=[(5, "А")])
    full_data_dir = write_data_folder(
        tmp_path / "both", reader_requests=[(5, "А"), (6, "Б")]
    )
    library_dir = str(tmp_path / "library")
    desk.add_readers(spark, partial_data_dir, library_dir)
    desk.add_readers(spark, full_data_dir, library_dir)
    for version in (None, 1):
        save_library(open_library(spark, library_dir, version), f"{library_dir}/")
        desk.add_readers(spark, full_data_dir, library_dir)
        assert sorted(
            collect_column(open_library(spark, library_dir).readers, "full_name")
        ) == ["А", "Б"]


def test_backfill_reruns_after_rollback(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", reader_requests=[(5, "А"), (6, "Б")]
    )
    options = StreamOptions(library_dir=str(tmp_path / "library"), batches=2)
    streams.stream_add_readers(spark, data_dir, options)
    library_v1 = open_library(spark, options.library_dir, version=1)
    assert save_library(library_v1, options.library_dir).library.readers.count() == 1
    assert streams.stream_add_readers(spark, data_dir, options).count() == 2


def test_republishing_replaces_reports_in_plain_parquet_directories(
    spark, odd_dir, tmp_path
):
    reports.publish_reports(spark, sample_data_path("sf0.001"), str(tmp_path))
    reports.publish_reports(spark, odd_dir, str(tmp_path))
    for name, report in FIXED_REPORTS.items():
        expected = collect_tuples(report(open_library(spark, odd_dir)))
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected)
    reports.publish_reports(spark, odd_dir, str(tmp_path), ["open_loans"])
    assert {path.name for path in tmp_path.iterdir()} == {"open_loans", "_superseded"}


def test_failed_staged_write_preserves_previous_output(spark, tmp_path):
    with new_edition(spark, str(tmp_path), ["numbers"]) as staging_dir:
        spark.range(3).write.parquet(f"{staging_dir}/numbers")
    with pytest.raises(OSError), new_edition(
        spark, str(tmp_path), ["numbers"]
    ) as staging_dir:
        spark.range(9).write.parquet(f"{staging_dir}/numbers")
        raise OSError("stopped on purpose")
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_rejects_unknown_report_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="best_sellers"):
        reports.publish_reports(
            spark, odd_dir, str(tmp_path), ["open_loans", "best_sellers"]
        )
    assert not list(tmp_path.iterdir())


def test_patched_table_supports_changing_merge_key(spark, tmp_path):
    def create_items_df(*rows: tuple):
        return spark.createDataFrame(rows, "a int, b int")

    snapshot = resume_snapshot(spark, str(tmp_path))
    snapshot = snapshot.publish(
        "whole", {"items": create_items_df((1, 10), (2, 20), (3, 30))}
    )
    snapshot = snapshot.publish(
        "by a",
        {"items": Merge(["a"], create_items_df((1, 11)), create_items_df((2, None)))},
    )
    snapshot = snapshot.publish(
        "by b", {"items": Merge(["b"], create_items_df((4, 30)))}
    )
    assert sorted(map(tuple, snapshot.read("items").collect())) == [(1, 11), (4, 30)]
