"""Sessionization of each reader's checkout requests into desk visits.

Time is divided into buckets as long as the session gap. A reader's requests in one bucket always
belong to the same visit, so they are pre-aggregated to one span per bucket before partitioning by
reader. The size of a reader's window partition is then bounded by the time range, regardless of how
many requests they make.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from lendhall.functions.dates import interval, slot_number, slot_start
from lendhall.functions.requests import is_checkout
from lendhall.ledger import post_view
from lendhall.library import Merge
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import (
    fits_broadcast,
    lookup_join,
    filter_by_request_keys,
    value_ranges,
)
from lendhall.plans.scratch import materialize
from lendhall.sources.journal import Journal
from lendhall.sources.snapshots import Snapshot, Writes

VISITS_TABLE = "reader_visits"
VISITS_JOURNAL = Journal("reader_visit_requests")

SESSION_GAP = timedelta(minutes=30)

# The merge key includes the end time so that filters on it are also pushed down to the patch files.
_VISIT_KEYS = ["reader_id", "last_time"]


def post_visits(snapshot: Snapshot, log: DataFrame) -> Snapshot:
    """Apply a circulation log batch to the visits table. A late row can merge two visits."""
    checkouts = log.filter(is_checkout()).dropna(subset=["reader_id", "desk_time"])
    requests = checkouts.select("seq", "reader_id", "book_id", "desk_time")
    return post_view(snapshot, VISITS_JOURNAL, requests, _update_visits)


def _time_bucket(time_col: str) -> Column:
    return slot_number(col(time_col), SESSION_GAP)


def _sessionize(spans: DataFrame) -> DataFrame:
    """Add ``visit``, the start time of the visit that each of a reader's spans belongs to."""
    reader_window = Window.partitionBy("reader_id").orderBy("first_time")
    previous_end = F.max("last_time").over(
        reader_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = col("first_time") <= previous_end + interval(SESSION_GAP)
    visit_start = when(is_same_visit, None).otherwise(col("first_time"))
    return spans.withColumn("visit", visit_start).withColumn(
        "visit", F.max("visit").over(reader_window)
    )


def _get_nearby_visits(saved_visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the saved visits of the batch's readers, pruned by time if the table is large."""
    if fits_broadcast(saved_visits):
        return filter_by_request_keys(saved_visits, requests, "reader_id")
    range_filters = [
        (
            col("last_time") >= slot_start(first_bucket - 1, SESSION_GAP),
            col("first_time") < slot_start(last_bucket + 2, SESSION_GAP),
        )
        for first_bucket, last_bucket in value_ranges(
            requests, _time_bucket("desk_time")
        )
    ]
    overlaps_range = reduce(
        or_, (lower & upper for lower, upper in range_filters), lit(False)
    )
    is_recent = range_filters[0][0] if range_filters else lit(False)
    return filter_by_request_keys(
        saved_visits.filter(is_recent & overlaps_range), requests, "reader_id"
    )


def _update_visits(snapshot: Snapshot, requests: DataFrame) -> Writes:
    """Upsert the visits that new requests start, extend or merge, and delete superseded ones."""
    spans = requests.groupBy(
        "reader_id", _time_bucket("desk_time").alias("new_slot")
    ).agg(F.min("desk_time").alias("first_time"), F.max("desk_time").alias("last_time"))
    if (saved_visits := snapshot.get(VISITS_TABLE)) is not None:
        spans = union_by_name(
            [
                spans,
                _get_nearby_visits(saved_visits, requests).select(
                    *_VISIT_KEYS, "first_time"
                ),
            ]
        )
    visit_window = Window.partitionBy("reader_id", "visit")
    visit_aggs = {
        "new": count("new_slot").over(visit_window),
        "end": F.max("last_time").over(visit_window),
    }
    affected_spans = materialize(
        _sessionize(spans).withColumns(visit_aggs).filter(col("new") > 0)
    )

    span_buckets = explode(
        sequence(_time_bucket("first_time"), _time_bucket("last_time"))
    )
    visit_buckets = affected_spans.select(
        "reader_id", "visit", span_buckets.alias("slot")
    ).distinct()
    bucketed_df = requests.withColumn("slot", _time_bucket("desk_time"))
    if (history_df := VISITS_JOURNAL.read(snapshot)) is not None:
        min_start_time = affected_spans.agg(F.min("first_time")).scalar()
        history_df = history_df.filter(col("desk_time") >= min_start_time).withColumn(
            "slot", _time_bucket("desk_time")
        )
        # However late a row arrives, only the requests of the affected visits are reprocessed.
        join_key = {"cell": xxhash64("reader_id", "slot")}
        affected_history_df = filter_by_request_keys(
            history_df.withColumns(join_key),
            visit_buckets.withColumns(join_key),
            "cell",
        )
        bucketed_df = union_by_name([bucketed_df, affected_history_df])
    visits = (
        lookup_join(bucketed_df, visit_buckets, ["reader_id", "slot"], "inner")
        .groupBy("reader_id", col("visit").alias("first_time"))
        .agg(
            F.max("desk_time").alias("last_time"),
            count("*").alias("requests"),
            count_distinct("book_id").alias("distinct_books"),
        )
    )
    superseded_visits = affected_spans.filter(
        isnull("new_slot") & (col("last_time") < col("end"))
    )
    return {VISITS_TABLE: Merge(_VISIT_KEYS, visits, superseded_visits)}
