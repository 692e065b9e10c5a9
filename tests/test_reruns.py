"""Test that interrupting and rerunning a job applies each request exactly once."""

from datetime import date

import pytest

from lendhall import open_library
from lendhall.cli import JOBS
from lendhall.jobs import desk, removals, reports, sql
from lendhall.sources.snapshots import open_snapshot, list_versions
from tests.one_by_one import SequentialModel
from tests.support import (
    assert_same_library,
    assert_same_rows,
    collect_column,
    read_data_folder,
    run_sql,
    stop_before_snapshot,
    collect_tuples,
    write_data_folder,
)


@pytest.mark.parametrize(
    "job",
    "add_books checkout_books return_loans desk_session delete_cascade issue_loan_ids".split(),
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_tuples(JOBS[job](spark, odd_dir, str(tmp_path)))
    assert_same_rows(JOBS[job](spark, odd_dir, str(tmp_path)), first_run_rows)
    assert list_versions(spark, str(tmp_path)) == [1]


def test_interrupted_merge_resumes_with_different_batch_boundaries(
    spark, odd_dir, tmp_path
):
    library_dir = str(tmp_path)
    with stop_before_snapshot(2):
        desk.merge_circulation_batches(spark, odd_dir, library_dir, batches=3)
    assert list_versions(spark, library_dir) == [1]
    snapshot = open_snapshot(spark, library_dir)
    processed_seqs = collect_column(snapshot.read("circulation_outcomes"), "seq")
    assert (
        snapshot.label
        == f"circulation_outcomes {min(processed_seqs)}..{max(processed_seqs)}"
    )

    changes = desk.merge_circulation_batches(spark, odd_dir, library_dir, batches=2)
    assert_same_rows(
        changes, run_sql(odd_dir, sql.statement("merge_circulation_batches"))[1]
    )
    tables = read_data_folder(odd_dir)
    model = SequentialModel(tables, date.today())
    model.serve({"circulation_log": tables["circulation_log"]})
    assert_same_library(open_library(spark, library_dir), model)


def test_author_counts_apply_each_change_exactly_once(spark, odd_dir, tmp_path):
    tables = read_data_folder(odd_dir)
    book_id = next(
        book["book_id"] for book in tables["books"] if book["author_id"] == -3
    )
    tables["delete_requests"] += [
        dict(seq=seq, kind="book", book_id=book_id) for seq in (-99, 999)
    ]
    partial_feeds = {
        feed: [request for request in tables[feed] if request["seq"] < 300]
        for feed in ("book_requests", "delete_requests")
    }
    partial_dir = write_data_folder(tmp_path / "early", **(tables | partial_feeds))
    full_dir = write_data_folder(tmp_path / "whole", **tables)
    report_dir = str(tmp_path / "report")

    with stop_before_snapshot(2):
        reports.refresh_author_counts(spark, partial_dir, report_dir)
    reports.refresh_author_counts(spark, partial_dir, report_dir)
    reports.refresh_author_counts(spark, full_dir, report_dir)
    report = reports.refresh_author_counts(spark, full_dir, report_dir)
    assert_same_rows(
        report, run_sql(full_dir, sql.statement("refresh_author_counts"))[1]
    )
    assert list_versions(spark, report_dir) == [1, 2, 3]


def test_cascade_delete_returns_only_rows_affected_by_its_own_requests(
    spark, odd_dir, tmp_path
):
    removals.delete_genres(spark, odd_dir, str(tmp_path))
    result = removals.delete_cascade(spark, odd_dir, str(tmp_path))
    assert_same_rows(result, run_sql(odd_dir, sql.statement("delete_cascade"))[1])


@pytest.mark.parametrize(
    "job",
    """
    add_readers add_books resolve_authors resolve_genres return_loans replay_circulation
    merge_circulation_batches desk_session apply_removals delete_cascade
    """.split(),
)
def test_incremental_run_returns_only_rows_from_current_feed(spark, tmp_path, job):
    for day in (100, 200):
        data_dir = write_data_folder(
            tmp_path / str(day),
            books=[(100,), (200,)],
            readers=[(1,)],
            reader_requests=[(day, "А")],
            book_requests=[(day, "Б", "В", "Г")],
            circulation_log=[(day, "checkout", day, day, 1), (day + 1, "return", day)],
            delete_requests=[dict(seq=day, kind="book", book_id=day)],
        )
        result = JOBS[job](spark, data_dir, str(tmp_path / "library"))
    keys = collect_column(result, "seq" if "seq" in result.columns else "borrowing_id")
    assert keys and set(keys) <= {200, 201}
