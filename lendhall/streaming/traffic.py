"""Hourly desk traffic aggregates, updated as late requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from lendhall.functions.dates import truncate_to_hour
from lendhall.functions.requests import is_checkout, is_return
from lendhall.ledger import post_view
from lendhall.library import Library
from lendhall.operators.lending import check_book_and_reader
from lendhall.plans.frames import union_by_name
from lendhall.sources.journal import Journal
from lendhall.sources.snapshots import Snapshot, Writes

HOURLY_TRAFFIC_TABLE = "desk_hours"
TRAFFIC_JOURNAL = Journal("desk_hour_requests")


def hourly_traffic(library: Library, requests: DataFrame) -> DataFrame:
    """Count each hour's requests by kind, and its checkouts with an unknown book or reader.

    A checkout for which both are unknown counts only as an unknown book.
    """
    validated_df = union_by_name(
        [
            check_book_and_reader(library, requests.filter(is_checkout())),
            requests.filter(~coalesce(is_checkout(), lit(False))),
        ]
    )
    return validated_df.groupBy(truncate_to_hour("desk_time").alias("hour_start")).agg(
        count("*").alias("requests"),
        count_if(is_checkout()).alias("checkouts"),
        count_if(is_return()).alias("return_requests"),
        count_if(col("refusal") == "book_not_found").alias("unknown_books"),
        count_if(col("refusal") == "reader_not_found").alias("unknown_readers"),
    )


def post_traffic(snapshot: Snapshot, log: DataFrame) -> Snapshot:
    """Apply a circulation log batch to the hourly table, skipping rows with null ``desk_time``."""
    requests = log.filter(isnotnull("desk_time")).drop("borrowing_id", "on_date")
    return post_view(snapshot, TRAFFIC_JOURNAL, requests, _update_hourly_traffic)


def _update_hourly_traffic(snapshot: Snapshot, requests: DataFrame) -> Writes:
    # With one row per hour, the table is small enough to rewrite in full.
    hourly_df = union_by_name(
        [snapshot.get(HOURLY_TRAFFIC_TABLE), hourly_traffic(snapshot.library, requests)]
    )
    sum_exprs = (F.sum(name).alias(name) for name in hourly_df.columns[1:])
    return {HOURLY_TRAFFIC_TABLE: hourly_df.groupBy("hour_start").agg(*sum_exprs)}
