"""Unmet demand: checkout requests made while every copy of a work was on loan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from lendhall.library import Library
from lendhall.operators.circulation import ReplayResult, replay_circulation
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregate
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize


def unmet_demand(library: Library, circulation_log: DataFrame) -> DataFrame:
    """Replay the log and return demand for each work with an ``already_on_loan`` rejection.

    A work is keyed by author id and title (null-safe), and ``copies`` is its number of books.
    ``lent`` and ``refusals`` count accepted and rejected checkouts. A rejection is ``unmet`` if every
    copy was on loan at the time, and ``unmet_readers`` counts the distinct readers affected.

    Availability is a running sum over each work's checkout, return and rejection events. Rejections
    are never cross-joined with copies, so this scales to works with many of both.
    """
    books = library.books.select("book_id", struct("author_id", "title").alias("work"))
    work_aggs = (F.min("book_id").alias("work_id"), count("*").alias("copies"))
    replay, works = run_concurrently(
        library.spark,
        lambda: replay_circulation(library, circulation_log),
        lambda: materialize(books.groupBy("work").agg(*work_aggs)),
    )
    copies = lookup_join(books, works, "work", "inner").drop("work")
    events = materialize(
        lookup_join(_build_loan_events(replay), copies, "book_id", "inner")
    )
    timeline = with_running_aggregate(
        events, "out", F.sum, col("step"), ["work_id"], ["seq"]
    )

    is_rejected = col("step") == 0
    is_unmet = is_rejected & (col("out") == col("copies"))
    demand = timeline.groupBy("work_id").agg(
        count_if((col("step") == 1) & isnotnull("seq")).alias("lent"),
        count_if(is_rejected).alias("refusals"),
        count_if(is_unmet).alias("unmet"),
        count_distinct(when(is_unmet, col("reader_id"))).alias("unmet_readers"),
    )
    works_with_rejections = works.join(demand.filter(col("refusals") > 0), "work_id")
    return works_with_rejections.select("work.*", "copies", *demand.columns[1:])


def _build_loan_events(replay: ReplayResult) -> DataFrame:
    """Return a ``step`` per book and ``seq``: 1 for a checkout, -1 for a return, 0 for a rejection.

    A book that is already on loan when the replay starts gets a checkout with a null ``seq``.
    """
    events = [
        replay.spells_out().select(
            "book_id",
            stack(lit(2), "since", lit(1), "until", lit(-1)).alias("seq", "step"),
        ),
        replay.checkouts.filter(col("status") == "already_on_loan").select(
            "book_id", "seq", lit(0).alias("step"), "reader_id"
        ),
    ]
    return union_by_name(events)
