"""Live summary metrics from a single stream of new readers, new books, checkouts and returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from lendhall.functions.requests import is_checkout, is_accepted, is_return
from lendhall.ledger import post_desk_session
from lendhall.library import Append, Library
from lendhall.operators.desk import DESK_FEEDS, DeskSession
from lendhall.operators.reports import sum_totals, summary_metrics, library_totals
from lendhall.plans.frames import conform_to_schema, union_by_name
from lendhall.schema import FEEDS, TABLES, TEXT, columns
from lendhall.sources.snapshots import Snapshot, Writes
from lendhall.sources.tables import read_feed

FIGURES_TABLE = "library_figures"

# Combined schema of the three feeds, so that a batch covers the same seq range in all of them.
DESK_FEED_SCHEMA = columns(
    feed=TEXT, **{f.name: f.dataType for feed in DESK_FEEDS for f in FEEDS[feed]}
)


def read_desk_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's three recorded feeds and union them under ``DESK_FEED_SCHEMA``."""
    feeds = (
        read_feed(spark, folder, feed).withColumn("feed", lit(feed))
        for feed in DESK_FEEDS
    )
    return conform_to_schema(union_by_name(feeds), DESK_FEED_SCHEMA)


def _load_totals(snapshot: Snapshot) -> DataFrame:
    """Load the saved totals, or recompute them if missing or another job has modified a table."""
    versions = {name: table.version for name, table in snapshot.tables.items()}
    if FIGURES_TABLE in versions and all(
        versions.get(name, 0) <= versions[FIGURES_TABLE] for name in TABLES
    ):
        return snapshot.read(FIGURES_TABLE).drop("avg_pages")
    return library_totals(snapshot.library)


def post_desk_batch(
    snapshot: Snapshot, batch: DataFrame, run_date: date | None = None
) -> Snapshot:
    """Apply a batch and incrementally update the summary metrics in the same snapshot."""

    def update_metrics(session: DeskSession) -> Writes:
        appended = {
            name: edit.rows
            for name, edit in session.edits.items()
            if isinstance(edit, Append)
        }
        totals_delta = library_totals(Library.of(snapshot.spark, **appended))
        accepted_df = session.changes["circulation_log"].outcomes.filter(is_accepted())
        borrowed_delta = accepted_df.agg(
            count_if(is_checkout()) - count_if(is_return())
        ).toDF("borrowed")
        totals = sum_totals(_load_totals(snapshot), totals_delta, borrowed_delta)
        return {FIGURES_TABLE: summary_metrics(totals, "pages", "paged_books")}

    feeds = {
        f: batch.filter(col("feed") == f).select(FEEDS[f].fieldNames())
        for f in DESK_FEEDS
    }
    return post_desk_session(snapshot, feeds, run_date, update_metrics)


def current_figures(snapshot: Snapshot) -> DataFrame:
    """Return a snapshot's summary metrics as a single row."""
    return summary_metrics(_load_totals(snapshot))
