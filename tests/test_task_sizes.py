"""Memory-intensive stages scale their task count with input size."""

import itertools
import os
import random
from collections import Counter
from collections.abc import Callable
from datetime import date

import pyarrow.parquet as pq
import pytest

from lendhall.analytics import network
from lendhall.cli import JOBS
from lendhall.jobs import sql
from lendhall.jobs.streams import StreamOptions
from tests.support import (
    assert_same_rows,
    capture_job_ids,
    create_library,
    run_sql,
    collect_tuples,
    write_data_folder,
)


def measure_max_stage_tasks(spark, action: Callable[[], object]) -> int:
    """Run the action and return the highest task count among its stages."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job_id in capture_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.fixture
def tasks(spark) -> int:
    """Return a target task count well above Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism * 3 + 16


def test_co_borrowing_parallelism_scales_with_pair_count(spark, monkeypatch, tasks):
    rng = random.Random(2)
    books_by_reader = [sorted(rng.sample(range(60), 20)) for _ in range(80)]
    edges = [
        (book_id, reader_id)
        for reader_id, book_ids in enumerate(books_by_reader)
        for book_id in book_ids
    ]
    pair_counts = Counter(
        pair
        for book_ids in books_by_reader
        for pair in itertools.combinations(book_ids, 2)
    )
    monkeypatch.setattr(
        network, "PAIRS_PER_TASK", pair_counts.total() // (2 * tasks), raising=False
    )
    library = create_library(
        spark, borrowings=[(n, *edge) for n, edge in enumerate(edges)]
    )
    actual = []

    pairs_df = network.find_co_borrowed_books(library)
    assert (
        measure_max_stage_tasks(spark, lambda: actual.extend(collect_tuples(pairs_df)))
        >= tasks
    )
    reader_counts = Counter(book_id for book_id, _ in edges)
    expected = [
        (a, b, n, n / (reader_counts[a] + reader_counts[b] - n))
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert_same_rows(actual, expected)


@pytest.fixture
def large_dir(configure, tmp_path, tasks) -> str:
    """Write a library of 8,000 loans and set the advisory partition size to target ``tasks`` tasks."""
    rng = random.Random(4)
    dates = [None, date(2024, 1, 5), date(2024, 1, 9), date(2024, 2, 1)]
    ids = [None, *range(30)]
    loans = [
        (n, *rng.choices(ids, k=2), rng.choice(dates), None, n > 9) for n in range(8000)
    ]
    events = [
        (n, "checkout", 9000 + n, n, n) if n % 2 else (n, "return", n)
        for n in range(12)
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        authors=[(0, "А", 1900, "Б"), (1, "В", 1900, ""), (2, "Г")],
        genres=[(0, "Д"), (1, "Е")],
        books=[(n, "Ж", n % 4, n % 3) for n in range(25)],
        readers=[(n, "З") for n in range(25)],
        borrowings=loans,
        circulation_log=events,
    )
    advisory_partition_bytes = (
        8 * os.path.getsize(f"{data_dir}/borrowings.parquet") // tasks
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                advisory_partition_bytes
            ),
        }
    )
    return data_dir


def test_rollup_parallelism_scales_with_loan_volume(spark, large_dir, tasks):
    job, actual = "circulation_rollup", []
    assert (
        measure_max_stage_tasks(
            spark, lambda: actual.extend(collect_tuples(JOBS[job](spark, large_dir)))
        )
        >= tasks
    )
    assert_same_rows(actual, run_sql(large_dir, sql.statement(job))[1])


@pytest.mark.parametrize(
    "job",
    [
        "stream_circulation",
        "replay_circulation",
        "merge_circulation_batches",
        "desk_session",
        "stream_library_stats",
    ],
)
def test_loan_merge_and_sort_avoids_oversized_partitions(
    spark, large_dir, tmp_path, job
):
    library_dir = str(tmp_path / "library")
    target = (
        StreamOptions(library_dir=library_dir, batches=2)
        if job.startswith("stream")
        else library_dir
    )
    assert_same_rows(
        JOBS[job](spark, large_dir, target), run_sql(large_dir, sql.statement(job))[1]
    )
    files = tmp_path.glob("library/tables/borrowings/*/*.parquet")
    assert 0 < max(pq.read_metadata(file).num_rows for file in files) < 800
