"""Test query plan properties that do not show in small results but matter at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import udf

from lendhall import Merge, ledger, open_library
from lendhall.cli import JOBS
from lendhall.jobs import sql
from lendhall.operators import circulation, loading
from lendhall.operators.search import answer_searches
from lendhall.plans import joins
from lendhall.plans.joins import filter_by_request_keys
from lendhall.plans.ordering import split_by_seq
from lendhall.schema import TABLES
from lendhall.sources.journal import Journal
from lendhall.sources.snapshots import resume_snapshot
from lendhall.sources.tables import read_feed
from lendhall.streaming import loan_pairs, visits
from tests.support import (
    assert_same_rows,
    executed_plan,
    create_df,
    capture_job_ids,
    run_sql,
    sample_data_path,
    measure_shuffle_writes,
)

DECLARATIVE_JOBS = """
    book_catalog genre_book_counts author_book_counts open_loans prolific_authors oldest_books
    author_ranking library_stats books_by_author books_by_title books_by_genre books_in_genres
    book_availability answer_searches validate_checkouts check_unique check_foreign_keys
    check_double_lending check_loan_states suggest_authors reader_accounts open_loan_ages
    reader_retention top_titles_by_genre circulation_rollup idle_books approx_loan_lengths
""".split()


def get_job_plan(spark, job: str) -> str:
    return executed_plan(JOBS[job](spark, sample_data_path("sf0.001")))


@pytest.fixture(autouse=True)
def as_if_large(configure) -> None:
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.mark.parametrize("job", DECLARATIVE_JOBS)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_job_plan(spark, job)
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|Python|Pandas", plan)
    # Only the one-row partial results of a global aggregate may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate(keys=[]" in child_node


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("books_by_genre_id", "EqualTo(genre_id,2)"),
        ("books_in_genres", "In(genre_id, [2,7])"),
        ("books_by_genre", "EqualTo(name,Вельдания)"),
        ("open_loans", "Not(EqualTo(returned,true))"),
        ("validate_checkouts", "EqualTo(kind,checkout)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, job, pushed):
    assert pushed in get_job_plan(spark, job)


def test_author_ranking_prunes_books_scan_to_one_column(spark):
    assert "ReadSchema: struct<author_id:bigint>" in get_job_plan(
        spark, "author_ranking"
    )


def test_top_titles_applies_window_group_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", get_job_plan(spark, "top_titles_by_genre")
    )


def test_small_batch_prefilters_patched_table_before_shuffle(spark, tmp_path):
    df = spark.range(2000).selectExpr("id", "id AS payload")
    snapshot = resume_snapshot(spark, str(tmp_path)).publish("whole", {"items": df})
    snapshot = snapshot.publish("patch", {"items": Merge(["id"], df.where("id < 900"))})
    lines = executed_plan(
        filter_by_request_keys(snapshot.read("items"), spark.range(2), "id")
    ).splitlines()
    scan_idx = next(i for i, line in enumerate(lines) if "items/00000001" in line)
    parent = next(
        line for line in reversed(lines[:scan_idx]) if re.search("Join|Exchange", line)
    )
    assert "BroadcastHashJoin" in parent and "LeftSemi" in parent


def test_redelivered_row_does_not_shuffle_journal(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "TINY_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    journal = Journal("outcomes")
    outcomes = spark.range(200_000).toDF("seq")
    snapshot = resume_snapshot(spark, str(tmp_path))
    snapshot = snapshot.publish(
        "history", {journal.table: outcomes}, reached={journal.table: 199_999}
    )
    requests = spark.range(200_000, 200_100).union(spark.range(5, 6)).toDF("seq")
    batches = []
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: batches.append(journal.unseen(snapshot, requests))
    )
    assert batches[0].span == (200_000, 200_099) and 0 < shuffled_rows < 100


def test_batch_id_ranges_are_pushed_down_to_loans_scan(spark):
    ids = (7, 10**9, 10**9, 10**9 + 1, 10**9 + 4)
    log = create_df(spark, "circulation_log", [(n, "return", n) for n in ids])
    library = open_library(spark, sample_data_path("sf0.001"))
    plan = executed_plan(circulation._get_known_loans(library, log, None))
    for low, high in ((7, 7), (10**9 + 1, 10**9 + 4)):
        predicate = f"GreaterThanOrEqual(borrowing_id,{low}),LessThanOrEqual(borrowing_id,{high})"
        assert predicate in plan


def create_daily_circulation_log(spark, day: int):
    time = datetime(2025, 1, day, 10)
    loan_id = 100 * day
    events = enumerate(("checkout", "return"), loan_id)
    return create_df(
        spark, "circulation_log", [(*e, loan_id, 1, 1, None, time) for e in events]
    )


def get_pushed_filters(plan: str, table_name: str) -> list[str]:
    """Return the filters pushed down to each scan of a snapshot table."""
    return re.findall(rf"tables/{table_name}/.*PushedFilters: (.*), ReadSchema", plan)


def test_batch_id_range_is_pushed_down_to_pairs_and_returns_scans(spark, tmp_path):
    snapshot = resume_snapshot(spark, str(tmp_path))
    for day in (1, 2, 3):
        snapshot = loan_pairs.post_loan_pairs(
            snapshot, create_daily_circulation_log(spark, day)
        )
    pairs, returns = loan_pairs._get_match_candidates(
        snapshot, create_daily_circulation_log(spark, 4)
    )
    scans = get_pushed_filters(executed_plan(pairs), loan_pairs.PAIRS_TABLE)
    scans += get_pushed_filters(executed_plan(returns), loan_pairs.PAIRS_JOURNAL.table)
    assert len(scans) == 4 and all(
        "GreaterThanOrEqual(borrowing_id,400)" in s for s in scans
    )


def test_batch_time_range_is_pushed_down_to_visits_scans(spark, tmp_path):
    snapshot = resume_snapshot(spark, str(tmp_path))
    for day in (1, 2, 3):
        snapshot = visits.post_visits(
            snapshot, create_daily_circulation_log(spark, day)
        )
    nearby_visits = visits._get_nearby_visits(
        snapshot.read(visits.VISITS_TABLE), create_daily_circulation_log(spark, 4)
    )
    scans = get_pushed_filters(executed_plan(nearby_visits), visits.VISITS_TABLE)
    predicate = "GreaterThanOrEqual(last_time,2025-01-04T09:30)"
    assert len(scans) == 3 and all(predicate in scan for scan in scans)


def test_circulation_batch_triggers_few_spark_jobs(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    snapshots = [resume_snapshot(spark, str(tmp_path), sample_data_path("sf0.001"))]
    for batch in split_by_seq(
        read_feed(spark, sample_data_path("sf0.001"), "circulation_log"), 4
    ):
        job_ids = capture_job_ids(
            spark,
            lambda: snapshots.append(ledger.post_circulation(snapshots[-1], batch)),
        )
        assert 0 < len(job_ids) <= 14


@pytest.mark.parametrize(
    "job",
    [
        *("answer_searches", "desk_session_answers", "check_foreign_keys"),
        *(
            "stream_circulation",
            "stream_loan_pairs",
            "stream_reader_visits",
            "unmet_demand",
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, configure, odd_dir, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(JOBS[job](spark, odd_dir), run_sql(odd_dir, sql.statement(job))[1])


def test_search_does_not_shuffle_every_ngram_with_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    library = open_library(spark, sample_data_path("sf0.01"))
    searches = create_df(
        spark, "search_requests", [(1, "title", "теор"), (2, "title", "ъъ")]
    )
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: answer_searches(library, searches).collect()
    )
    assert 0 < shuffled_rows < 4 * library.books.count()


def test_deleting_loans_of_few_books_does_not_shuffle_loans_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    data_dir = sample_data_path("sf0.01")
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: JOBS["delete_book_loans"](spark, data_dir)
    )
    assert 0 < shuffled_rows < open_library(spark, data_dir).borrowings.count() / 10


def test_bulk_load_validation_scans_feed_once_per_table(spark, odd_dir):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string", useArrow=False)
    def count_reads(name):
        rows_read.add(1)
        return name

    feed = read_feed(spark, odd_dir, "import_rows")
    instrumented_df = feed.withColumn(
        "table_name", count_reads.asNondeterministic()("table_name")
    )
    loading.bulk_load(open_library(spark, odd_dir), instrumented_df)
    assert rows_read.value == len(TABLES) * feed.count()


def test_small_batches_match_sql_when_loans_exceed_broadcast_threshold(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    data_dir = sample_data_path("sf0.001")
    job = "stream_circulation"
    assert not joins.fits_broadcast(open_library(spark, data_dir).borrowings)
    assert_same_rows(
        JOBS[job](spark, data_dir), run_sql(data_dir, sql.statement(job))[1]
    )
