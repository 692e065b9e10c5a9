"""Test that a mismatched checkpoint never causes a stream to skip requests."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lendhall import ledger, open_library, save_library
from lendhall.cli import JOBS
from lendhall.jobs import sql, streams
from lendhall.jobs.streams import StreamOptions
from lendhall.schema import FEEDS
from lendhall.streaming.checkpoints import Checkpoint, CheckpointMismatchError
from lendhall.streaming.feeds import FeedStream
from tests.support import (
    assert_same_rows,
    collect_column,
    append_feed_file,
    create_df,
    read_data_folder,
    run_sql,
)


@pytest.fixture
def stream(spark, tmp_path) -> FeedStream:
    """Return a reader request stream with two files committed and a third pending."""
    dirs = (str(tmp_path / name) for name in ("feed", "library", "checkpoint"))
    stream = FeedStream(
        spark, FEEDS["reader_requests"], ledger.post_readers, *dirs, job="one"
    )
    for request in [(1, "А"), (2, "Б")]:
        append_feed_file(tmp_path / "feed", "reader_requests", [request])
    stream.catch_up(max_files=1)
    append_feed_file(tmp_path / "feed", "reader_requests", [(3, "В")])
    return stream


def names(stream: FeedStream) -> str:
    return "".join(
        sorted(collect_column(stream.catch_up().library.readers, "full_name"))
    )


@pytest.mark.parametrize("live", [False, True])
def test_jobs_sharing_options_each_read_full_feed(spark, odd_dir, tmp_path, live):
    append_feed_file(
        tmp_path / "feed",
        "circulation_log",
        read_data_folder(odd_dir)["circulation_log"],
    )
    feed_dir, library_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("feed", "library", "checkpoint")
    )
    options = StreamOptions(
        feed_dir if live else None, library_dir, checkpoint_dir, batches=1
    )
    for job in ("stream_desk_traffic", "stream_circulation"):
        _, expected = run_sql(odd_dir, sql.statement(job))
        assert_same_rows(JOBS[job](spark, odd_dir, options), expected)


def test_rejects_checkpoint_from_different_job_or_library(spark, stream, tmp_path):
    with pytest.raises(CheckpointMismatchError, match="belongs to the job one"):
        replace(stream, job="two").start()

    other_stream = replace(stream, library_dir=str(tmp_path / "other"))
    for seq in (7, 8, 9):
        with pytest.raises(CheckpointMismatchError, match="does not follow on"):
            other_stream.start()
        ledger.post_readers(
            other_stream.snapshot(), create_df(spark, "reader_requests", [(seq, "Я")])
        )
    with pytest.raises(CheckpointMismatchError, match="does not follow on"):
        other_stream.start()
    assert names(stream) == "АБВ"


def test_checkpoint_stays_valid_after_external_writes_and_library_move(
    spark, stream, tmp_path
):
    ledger.post_readers(
        stream.snapshot(), create_df(spark, "reader_requests", [(9, "Я")])
    )
    save_library(open_library(spark, stream.library_dir), stream.library_dir)
    moved_dir = (tmp_path / "library").rename(tmp_path / "moved")
    assert names(replace(stream, library_dir=str(moved_dir))) == "АБВЯ"


def test_rollback_requires_adopting_checkpoint_or_reprocessing_feed(
    spark, stream, tmp_path
):
    save_library(open_library(spark, stream.library_dir, version=1), stream.library_dir)
    with pytest.raises(CheckpointMismatchError, match="does not follow on"):
        stream.start()
    stream.adopt_checkpoint()
    assert names(stream) == "АВ"
    assert names(replace(stream, checkpoint_dir=str(tmp_path / "new"))) == "АБВ"


def test_checkpoint_without_receipt_must_be_adopted(spark, empty_dir, tmp_path):
    append_feed_file(tmp_path / "feed", "reader_requests", [(1, "А")])
    options = StreamOptions(
        *(str(tmp_path / name) for name in ("feed", "library", "streams"))
    )
    writer = (
        spark.readStream.schema(FEEDS["reader_requests"])
        .parquet(options.feed_dir)
        .writeStream
    )
    writer = writer.option(
        "checkpointLocation", f"{options.checkpoint_dir}/readers/checkpoint"
    )
    writer.format("noop").trigger(availableNow=True).start().awaitTermination()

    append_feed_file(tmp_path / "feed", "reader_requests", [(2, "Б")])
    with pytest.raises(CheckpointMismatchError, match="does not say by which job"):
        streams.stream_add_readers(spark, empty_dir, options)
    readers_df = streams.stream_add_readers(
        spark, empty_dir, replace(options, adopt_checkpoint=True)
    )
    assert collect_column(readers_df, "full_name") == ["Б"]


def test_backfill_restarts_when_library_is_missing(spark, stream, tmp_path):
    backfill_df = create_df(spark, "reader_requests", [(5, "Д"), (6, "Е")])
    assert stream.backfill(backfill_df, 1).library.readers.count() == 4
    (tmp_path / "library").rename(tmp_path / "archived")
    assert stream.backfill(backfill_df, 1).library.readers.count() == 2


def test_failure_between_snapshot_and_receipt_does_not_reapply_batch(
    stream, monkeypatch
):
    def raise_error(*_) -> None:
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(Checkpoint, "record", raise_error)
        stream.catch_up()
    assert names(stream) == "АБВ" and stream.snapshot().version == 3


def test_multi_batch_run_leaves_single_receipt(stream, tmp_path):
    assert len(list(tmp_path.glob("checkpoint/receipts/*.json"))) == 1


def test_running_stream_fails_when_library_is_rolled_back(spark, stream, tmp_path):
    query = stream.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        save_library(open_library(spark, stream.library_dir, 1), stream.library_dir)
        append_feed_file(tmp_path / "feed", "reader_requests", [(4, "Г")])
        with pytest.raises(StreamingQueryException, match="does not follow on"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(stream.snapshot().library.readers, "full_name") == ["А"]
    assert names(replace(stream, checkpoint_dir=str(tmp_path / "new"))) == "АБВГ"
