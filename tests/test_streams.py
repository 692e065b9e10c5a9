"""Streaming results are independent of batch boundaries, redeliveries and restarts."""

import logging
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import datetime

import pytest

from lendhall import ledger, open_library
from lendhall.cli import JOBS
from lendhall.jobs import removals, sql, streams
from lendhall.jobs.streams import StreamOptions
from lendhall.operators.reports import library_stats
from lendhall.schema import FEEDS
from lendhall.sources.snapshots import open_snapshot, resume_snapshot, list_versions
from lendhall.streaming import figures, visits
from lendhall.streaming.feeds import FeedStream
from tests.support import (
    assert_same_rows,
    collect_column_by_seq,
    collect_column,
    append_feed_file,
    create_df,
    read_data_folder,
    run_sql,
    stop_before_snapshot,
    collect_tuples,
    write_data_folder,
)


@pytest.mark.parametrize(
    ("job", "feed", "arrives_in_order"),
    [
        ("stream_circulation", "circulation_log", True),
        ("stream_add_books", "book_requests", True),
        ("stream_add_readers", "reader_requests", True),
        ("stream_desk_traffic", "circulation_log", False),
        ("stream_loan_pairs", "circulation_log", False),
        ("stream_reader_visits", "circulation_log", False),
    ],
)
def test_matches_sql_after_redelivery_and_restart(
    spark, odd_dir, tmp_path, job, feed, arrives_in_order
):
    rows = read_data_folder(odd_dir)[feed]
    if arrives_in_order:
        rows.sort(key=lambda row: row["seq"])
    batch_size = len(rows) // 3
    for start, end in (
        (0, batch_size),
        (batch_size, 2 * batch_size),
        (2 * batch_size, len(rows)),
    ):
        redelivered_rows = random.Random(start).sample(rows[:start], start // 4)
        append_feed_file(tmp_path / "feed", feed, rows[start:end] + redelivered_rows)
    dirs = (str(tmp_path / name) for name in ("feed", "library", "checkpoint"))
    options = StreamOptions(*dirs, max_files=1)

    with stop_before_snapshot(2):
        JOBS[job](spark, odd_dir, options)
    assert list_versions(spark, options.library_dir) == [1]
    assert_same_rows(
        JOBS[job](spark, odd_dir, options), run_sql(odd_dir, sql.statement(job))[1]
    )
    assert list_versions(spark, options.library_dir) == [1, 2, 3]


def test_small_first_batch_atomically_patches_copy_of_source(spark, tmp_path):
    initial_loans = [(1, 1, 1, None, None, False), (2, 2, 1, None, None, True)]
    parent_tables = {"books": [(1, "А"), (2, "Б")], "readers": [(1, "Первый")]}
    source_dir = write_data_folder(
        tmp_path / "origin", borrowings=initial_loans, **parent_tables
    )
    # The return references a nonexistent book and reader; only checkouts are rejected for that.
    events = [
        (1, "return", 1, 99, 99),
        (2, "checkout", 3, 1, 1),
        (3, "checkout", 4, 99, 1),
    ]
    append_feed_file(tmp_path / "feed", "circulation_log", events)
    options = StreamOptions(str(tmp_path / "feed"), str(tmp_path / "library"))

    with stop_before_snapshot(1):
        streams.stream_circulation(spark, source_dir, options)
    assert_same_rows(
        resume_snapshot(spark, options.library_dir, source_dir).library.borrowings,
        initial_loans,
    )

    streams.stream_circulation(spark, source_dir, options)
    write_data_folder(tmp_path / "origin", **parent_tables)
    snapshot = open_snapshot(spark, options.library_dir)
    assert snapshot.version == 1 and len(snapshot.tables["borrowings"].patches) == 1
    expected = [
        (1, 1, 1, None, None, True),
        initial_loans[1],
        (3, 1, 1, None, None, False),
    ]
    assert_same_rows(snapshot.library.borrowings, expected)
    assert collect_column_by_seq(
        ledger.CIRCULATION_JOURNAL.read(snapshot), "status"
    ) == ["ok", "ok", "book_not_found"]


def test_stream_processes_new_files_and_recovers_from_checkpoint_loss(spark, tmp_path):
    def create_stream(checkpoint_name: str) -> FeedStream:
        dirs = (str(tmp_path / name) for name in ("feed", "library", checkpoint_name))
        return FeedStream(
            spark, FEEDS["reader_requests"], ledger.post_readers, *dirs, job="a"
        )

    query = create_stream("first").start(every="100 milliseconds")
    try:
        # The requests arrive out of order; the late one must be processed, not dropped.
        for request in [(20, "Второй"), (10, "Первый")]:
            append_feed_file(tmp_path / "feed", "reader_requests", [request])
            query.processAllAvailable()
    finally:
        query.stop()
    snapshot = create_stream("second").catch_up()
    assert snapshot.version == 2
    assert collect_column(
        snapshot.library.readers.orderBy("reader_id"), "full_name"
    ) == ["Второй", "Первый"]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "lendhall.streaming")
    source_dir = write_data_folder(
        tmp_path / "origin", books=[(1, "А")], readers=[(1, "Первый")]
    )
    options = StreamOptions(
        f"{tmp_path}/feed", f"{tmp_path}/library", every="100 milliseconds"
    )
    checkout_request = (1, "checkout", 7, 1, 1)
    return_request = (2, "return", 7)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streams.stream_circulation, spark, source_dir, options)
        while not spark.streams.active:
            assert not wait([future], 0.1).done, future.exception()
        [query] = spark.streams.active
        try:
            for request in (checkout_request, return_request, checkout_request):
                append_feed_file(tmp_path / "feed", "circulation_log", [request])
                query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert collect_tuples(future.result()) == [(7, 1, 1, None, None, True)]
    assert [line for line in caplog.messages if line.startswith("circulation: ")] == [
        "circulation: circulation_outcomes 1..1; at snapshot 1",
        "circulation: circulation_outcomes 2..2; at snapshot 2",
        "circulation: nothing new; at snapshot 2",
    ]


def test_trigger_interval_requires_feed_dir():
    with pytest.raises(ValueError, match="feed_dir"):
        StreamOptions(every="1 minute")


def test_reads_old_file_in_subdirectory(spark, empty_dir, tmp_path):
    options = StreamOptions(str(tmp_path / "feed"), str(tmp_path / "library"))
    append_feed_file(tmp_path / "feed", "reader_requests", [(1, "Первый")])
    streams.stream_add_readers(spark, empty_dir, options)
    append_feed_file(tmp_path / "feed" / "found", "reader_requests", [(2, "Второй")])
    os.utime(tmp_path / "feed" / "found" / "0.parquet", (1_500_000_000,) * 2)
    assert streams.stream_add_readers(spark, empty_dir, options).count() == 2


def test_live_feed_continues_after_resumed_backfill(spark, odd_dir, tmp_path):
    options = StreamOptions(library_dir=str(tmp_path / "library"), batches=2)
    with stop_before_snapshot(2):
        streams.stream_add_readers(spark, odd_dir, options)
    _, expected = run_sql(odd_dir, sql.statement("stream_add_readers"))
    assert_same_rows(streams.stream_add_readers(spark, odd_dir, options), expected)

    redelivered_rows = read_data_folder(odd_dir)["reader_requests"]
    append_feed_file(
        tmp_path / "feed",
        "reader_requests",
        [*redelivered_rows, (2**63 - 1, "Последний")],
    )
    live_options = replace(options, feed_dir=str(tmp_path / "feed"))
    assert (
        streams.stream_add_readers(spark, odd_dir, live_options).count()
        == len(expected) + 1
    )


def test_late_event_merges_two_visit_sessions(spark, tmp_path):
    def make_timestamp(hour: int, minute: int) -> datetime:
        return datetime(2025, 1, 1, hour, minute)

    def process_batch(snapshot, *requests: tuple):
        events = [
            (seq, "checkout", None, book_id, 1, None, event_time)
            for seq, book_id, event_time in requests
        ]
        return visits.post_visits(snapshot, create_df(spark, "circulation_log", events))

    initial_snapshot = process_batch(
        resume_snapshot(spark, str(tmp_path)),
        (1, 7, make_timestamp(10, 0)),
        (2, 7, make_timestamp(11, 0)),
    )
    assert initial_snapshot.read(visits.VISITS_TABLE).count() == 2
    merged_snapshot = process_batch(initial_snapshot, (3, 8, make_timestamp(10, 30)))
    assert collect_tuples(merged_snapshot.read(visits.VISITS_TABLE)) == [
        (1, make_timestamp(10, 0), make_timestamp(11, 0), 3, 2)
    ]


def test_incremental_stats_match_full_recompute_at_every_snapshot(
    spark, odd_dir, tmp_path
):
    library_dir = str(tmp_path)
    streams.stream_library_stats(
        spark, odd_dir, StreamOptions(library_dir=library_dir, batches=2)
    )
    removals.delete_cascade(spark, odd_dir, library_dir)
    assert list_versions(spark, library_dir) == [1, 2, 3]
    for version in (1, 2, 3):
        stats_df = figures.current_figures(open_snapshot(spark, library_dir, version))
        assert collect_tuples(stats_df) == collect_tuples(
            library_stats(open_library(spark, library_dir, version))
        )


def test_backfill_resumes_from_checkpoint(spark, tmp_path):
    processed_batches = []

    def process_batch(snapshot, batch_df):
        processed_batches.append(sorted(collect_column(batch_df, "seq")))
        return ledger.post_readers(snapshot, batch_df)

    dirs = (str(tmp_path / name) for name in ("feed", "library", "checkpoint"))
    stream = FeedStream(
        spark, FEEDS["reader_requests"], process_batch, *dirs, job="readers"
    )
    history_df = create_df(
        spark, "reader_requests", [(seq, "А") for seq in (6, 1, 4, 3, 2, 5)]
    )
    with stop_before_snapshot(2):
        stream.backfill(history_df, 3)
    assert stream.backfill(history_df, 3).library.readers.count() == 6
    assert processed_batches == [[1, 2], [3, 4], [3, 4], [5, 6]]


def test_reads_file_name_with_spaces_and_glob_characters(spark, empty_dir, tmp_path):
    append_feed_file(tmp_path / "feed", "reader_requests", [(1, "Первый")])
    (tmp_path / "feed" / "0.parquet").rename(
        tmp_path / "feed" / "день [1] {a} 50%+.parquet"
    )
    options = StreamOptions(str(tmp_path / "feed"), str(tmp_path / "library"))
    assert streams.stream_add_readers(spark, empty_dir, options).count() == 1


def test_concurrent_streams_serialize_commits_to_shared_library(spark, tmp_path):
    source_dir = write_data_folder(
        tmp_path / "origin", books=[(1, "А")], readers=[(1, "Первый")]
    )
    library_dir = f"{tmp_path}/library"

    def create_stream(feed: str, process_batch, *requests: tuple) -> FeedStream:
        def process_with_delay(snapshot, batch_df):
            time.sleep(1)
            return process_batch(snapshot, batch_df)

        for request in requests:
            append_feed_file(tmp_path / feed, feed, [request])
        dirs = f"{tmp_path}/{feed}", library_dir, f"{tmp_path}/checkpoints/{feed}"
        return FeedStream(
            spark, FEEDS[feed], process_with_delay, *dirs, source_dir, job=feed
        )

    checkout_request = (1, "checkout", 7, 1, 1)
    return_request = (3, "return", 7)
    feed_streams = (
        create_stream(
            "circulation_log", ledger.post_circulation, checkout_request, return_request
        ),
        create_stream(
            "reader_requests", ledger.post_readers, (2, "Второй"), (4, "Третий")
        ),
    )
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda stream: stream.catch_up(max_files=1), feed_streams))
    library = open_library(spark, library_dir)
    assert list_versions(spark, library_dir) == [1, 2, 3, 4]
    assert collect_tuples(library.borrowings) == [(7, 1, 1, None, None, True)]
    assert library.readers.count() == 3


def test_max_bytes_splits_backlog_into_micro_batches(spark, empty_dir, tmp_path):
    for seqs in ([1], [2], range(3, 2000), [2000]):
        append_feed_file(
            tmp_path / "feed", "reader_requests", [(seq, "А") for seq in seqs]
        )
    max_batch_bytes = 2 * (tmp_path / "feed" / "0.parquet").stat().st_size
    library_dir = f"{tmp_path}/library"
    options = StreamOptions(f"{tmp_path}/feed", library_dir, max_bytes=max_batch_bytes)
    assert streams.stream_add_readers(spark, empty_dir, options).count() == 2000
    labels = [
        open_snapshot(spark, library_dir, version).label
        for version in list_versions(spark, library_dir)
    ]
    assert [label.split()[1] for label in labels] == ["1..2", "3..1999", "2000..2000"]
    with pytest.raises(ValueError, match="either"):
        replace(options, max_files=1)
