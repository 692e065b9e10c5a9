"""Replay a circulation log in which loan ids are assigned by the library rather than the desk.

A loan's id depends on how many checkouts were accepted before it across all books, but whether a
checkout is accepted does not depend on that id. So every checkout gets a provisional id, the log is
replayed per book, and the accepted checkouts get their final ids afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lendhall.functions.requests import is_checkout, is_accepted
from lendhall.library import Change, Library, Merge
from lendhall.operators.circulation import LOAN_KEY, replay_circulation
from lendhall.plans.frames import deduplicate_requests, union_by_name
from lendhall.plans.joins import lookup_join, filter_by_request_keys
from lendhall.plans.ordering import assign_ids
from lendhall.plans.scratch import materialize


def issue_loan_ids(
    library: Library, log: DataFrame, earlier: DataFrame | None = None
) -> Change:
    """Apply a log in ``seq`` order, assigning the next loan id to each accepted checkout.

    A request's ``borrowing_id`` is only a slip number, which may be null or reused. A return
    resolves to the loan stored under that id before the log began, or otherwise to the loan of the
    first checkout with that slip number. Requests are rejected as in ``replay_circulation``, but
    never because of their slip number. The outcomes have the columns ``seq``, ``kind``, ``slip``,
    ``status`` and ``loan_id``.

    Args:
        earlier: The outcomes of earlier batches of the same log.
    """
    last_ids = library.last_ids("borrowings")
    deduplicated = deduplicate_requests(log.drop("desk_time")).withColumnRenamed(
        LOAN_KEY, "slip"
    )
    requests, _ = assign_ids(
        deduplicated, "provisional", when(is_checkout(), "borrowings"), last_ids
    )
    resolved = lookup_join(
        requests, _resolve_slip_loans(library, requests, earlier), "slip"
    )
    provisional_log = materialize(
        resolved.withColumn(LOAN_KEY, coalesce("provisional", "named_loan"))
    )
    replay = replay_circulation(library, provisional_log)

    accepted_checkouts = replay.outcomes.filter(is_checkout() & is_accepted()).select(
        "seq", LOAN_KEY
    )
    id_mapping, last_ids = assign_ids(
        accepted_checkouts, "issued_id", lit("borrowings"), last_ids
    )

    def remap_to_final_ids(rows: DataFrame) -> DataFrame:
        joined = lookup_join(rows, id_mapping.drop("seq"), LOAN_KEY)
        return joined.withColumn(LOAN_KEY, coalesce("issued_id", LOAN_KEY)).drop(
            "issued_id"
        )

    outcomes = (
        remap_to_final_ids(replay.outcomes)
        .join(requests.select("seq", "slip"), "seq")
        .select(
            "seq",
            "kind",
            "slip",
            "status",
            when(is_accepted(), col(LOAN_KEY)).alias("loan_id"),
        )
    )
    loan_upserts = Merge(
        [LOAN_KEY], remap_to_final_ids(replay.edits["borrowings"].rows)
    )
    return Change(library, outcomes, {"borrowings": loan_upserts}, last_ids)


def _resolve_slip_loans(
    library: Library, requests: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Map each ``slip`` to ``named_loan``; null if an earlier batch rejected its first checkout."""
    stored_ids = filter_by_request_keys(
        library.keys("borrowings").toDF("slip"), requests, "slip"
    )
    batch_checkouts = requests.filter(is_checkout()).withColumnRenamed(
        "provisional", "loan_id"
    )
    candidates = [batch_checkouts.select("slip", "seq", "loan_id")]
    if earlier is not None:
        earlier_checkouts = earlier.filter(is_checkout()).select(
            "slip", "seq", "loan_id"
        )
        issued_ids = filter_by_request_keys(
            earlier_checkouts.select(col("loan_id").alias("slip")), requests, "slip"
        )
        stored_ids = stored_ids.join(issued_ids, "slip", "left_anti")
        candidates.insert(
            0, filter_by_request_keys(earlier_checkouts, requests, "slip")
        )
    candidates.insert(0, stored_ids.withColumn("loan_id", col("slip")))
    ranked = union_by_name(
        rows.withColumn("rank", lit(rank)) for rank, rows in enumerate(candidates)
    )
    first_loan_id = F.min(struct("rank", "seq", "loan_id"))["loan_id"]
    return ranked.groupBy("slip").agg(first_loan_id.alias("named_loan"))
