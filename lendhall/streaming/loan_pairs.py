"""Incremental matching of checkout requests to their returns, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    equal_null,
    isnotnull,
    least,
    lit,
    when,
)

from lendhall.functions.dates import interval
from lendhall.functions.requests import is_checkout, is_return
from lendhall.ledger import post_view
from lendhall.library import Merge
from lendhall.operators.circulation import LOAN_KEY
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import (
    fits_broadcast,
    filter_by_request_keys,
    coalesce_if_tiny,
    value_ranges,
    in_ranges,
)
from lendhall.plans.ordering import with_running_aggregate
from lendhall.sources.journal import Journal
from lendhall.sources.snapshots import Snapshot, Writes

PAIRS_TABLE = "loan_pairs"
WATERMARK_TABLE = "loan_pair_clock"
PAIRS_JOURNAL = Journal("loan_pair_requests")

LOAN_PERIOD = timedelta(days=30)

# The merge key includes the loan id so that filters on it are also pushed down to the patch files.
_PAIR_KEYS = [LOAN_KEY, "seq"]


def post_loan_pairs(snapshot: Snapshot, log: DataFrame) -> Snapshot:
    """Apply a batch of the circulation log to the loan pairs table."""
    requests = log.select("seq", "kind", LOAN_KEY, "desk_time").dropna(
        subset=[LOAN_KEY, "desk_time"]
    )
    return post_view(snapshot, PAIRS_JOURNAL, requests, _update_pairs)


def _update_pairs(snapshot: Snapshot, requests: DataFrame) -> Writes:
    """Match new checkouts against all returns, and new returns against the saved pairs."""
    earliest_return = least("found", "return_time")
    upserts_df = (
        _with_next_return(*_get_match_candidates(snapshot, requests))
        .filter(col("is_new") | ~equal_null(earliest_return, "return_time"))
        .select("seq", LOAN_KEY, "checkout_time", earliest_return.alias("return_time"))
    )
    event_times = coalesce_if_tiny(
        union_by_name([snapshot.get(WATERMARK_TABLE), requests.select("desk_time")])
    )
    return {
        PAIRS_TABLE: Merge(_PAIR_KEYS, upserts_df),
        WATERMARK_TABLE: event_times.agg(F.max("desk_time").alias("desk_time")),
    }


def _get_match_candidates(
    snapshot: Snapshot, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's pairs and returns, plus the saved pairs and returns they could match."""
    returns = requests.filter(is_return())
    pairs = requests.filter(is_checkout()).select(
        "seq",
        LOAN_KEY,
        col("desk_time").alias("checkout_time"),
        lit(None).cast("timestamp_ntz").alias("return_time"),
        lit(True).alias("is_new"),
    )
    if (saved_pairs := snapshot.get(PAIRS_TABLE)) is None:
        return pairs, returns
    saved_returns = PAIRS_JOURNAL.read(snapshot).filter(is_return())
    # For small tables, a full scan is faster than computing the key ranges.
    if not (fits_broadcast(saved_pairs) and fits_broadcast(saved_returns)):
        range_filter = in_ranges(LOAN_KEY, value_ranges(requests, col(LOAN_KEY)))
        saved_pairs = saved_pairs.filter(range_filter)
        saved_returns = saved_returns.filter(range_filter)
    saved_pairs = filter_by_request_keys(saved_pairs, returns, LOAN_KEY)
    saved_returns = filter_by_request_keys(saved_returns, pairs, LOAN_KEY)
    return union_by_name([pairs, saved_pairs]), union_by_name([returns, saved_returns])


def _with_next_return(pairs: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``found``, the time of the loan's first return at or after the checkout.

    This is a running minimum of return times in descending time order, so a hot loan id with many
    checkouts and returns costs a sort rather than a many-to-many join.
    """
    events = union_by_name(
        [
            pairs.withColumn("time", col("checkout_time")),
            returns.select(
                "seq", LOAN_KEY, "desk_time", col("desk_time").alias("time")
            ),
        ]
    )
    order_by = [desc("time"), asc_nulls_last("desk_time"), "seq"]
    matched_df = with_running_aggregate(
        events, "found", F.min, col("desk_time"), [LOAN_KEY], order_by
    )
    return matched_df.filter(isnotnull("checkout_time"))


def loan_pairs(snapshot: Snapshot, period: timedelta = LOAN_PERIOD) -> DataFrame:
    """Return each checkout request with its first return within ``period`` and its ``outcome``.

    The outcome is ``returned`` if there is such a return, ``kept`` if the watermark has passed the
    due time without one, and ``pending`` otherwise. It is computed at read time, so saved rows do
    not need to be rewritten as time advances.
    """
    due_time = col("checkout_time") + interval(period)
    is_returned_on_time = col("return_time") <= due_time
    outcome = (
        when(is_returned_on_time, "returned")
        .when(snapshot.read(WATERMARK_TABLE).scalar() > due_time, "kept")
        .otherwise("pending")
    )
    return snapshot.read(PAIRS_TABLE).withColumns(
        {
            "return_time": when(is_returned_on_time, col("return_time")),
            "outcome": outcome,
        }
    )
