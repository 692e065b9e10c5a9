"""Replay interleaved checkouts and returns with the same result as sequential processing.

Order matters only within a book, and most of the work does not depend on it:

1. Per loan id: find the checkout that may use the id and the return that would close the loan.
2. Per book: find the checkouts for which it is available. Only this step is inherently sequential.
3. Per return: check whether its loan exists.

The requests and the related stored loans are unioned into one DataFrame for the first two steps,
so each step is a single shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from lendhall.functions.loans import is_open
from lendhall.functions.requests import is_checkout, is_accepted, is_return
from lendhall.library import Change, Library, Merge
from lendhall.operators.lending import check_book_and_reader
from lendhall.plans import joins
from lendhall.plans.frames import deduplicate_requests, union_by_name
from lendhall.plans.joins import lookup_join, mark
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize
from lendhall.plans.turns import MAX_SEQ, find_hot_keys, resolve_claims

LOAN_KEY = "borrowing_id"

_IS_NOT_CHECKOUT = "kind IS DISTINCT FROM 'checkout'"


@dataclass(frozen=True, kw_only=True)
class ReplayResult(Change):
    """The change produced by replaying a log, with its intermediate results.

    Attributes:
        checkouts: Each checkout with its ``status``, and ``closed_at``, the seq of the return that
            would close its loan.
        stored_returns: The id and ``closed_at`` of each stored loan that the log closes.
    """

    checkouts: DataFrame
    stored_returns: DataFrame

    def spells_out(self) -> DataFrame:
        """Return each book's on-loan intervals: ``book_id`` and the seqs ``since`` and ``until``.

        ``since`` is null if the book was already on loan before the log, and ``until`` is
        ``MAX_SEQ`` if it is still on loan afterwards.
        """
        until = coalesce("closed_at", lit(MAX_SEQ))
        open_loans = self.before.borrowings.filter(is_open()).join(
            self.stored_returns, LOAN_KEY, "left"
        )
        accepted_checkouts = self.checkouts.filter(is_accepted())
        return union_by_name(
            [
                accepted_checkouts.select(
                    "book_id", col("seq").alias("since"), until.alias("until")
                ),
                open_loans.groupBy("book_id").agg(F.max(until).alias("until")),
            ]
        )


def replay_circulation(
    library: Library,
    log: DataFrame,
    earlier: DataFrame | None = None,
    new_books: DataFrame | None = None,
    new_readers: DataFrame | None = None,
) -> ReplayResult:
    """Apply a circulation log in ``seq`` order, so a book can be lent, returned and lent again.

    Each checkout supplies its own loan id. It is rejected as ``book_not_found``,
    ``reader_not_found``, ``already_on_loan``, ``not_null`` if it has no id, or ``unique`` if the id
    is already stored or appeared on any earlier checkout. A return is rejected as
    ``loan_not_found`` or ``not_open``. Any other kind is rejected as ``bad_kind``. The outcomes
    have the columns ``seq``, ``kind``, ``borrowing_id`` and ``status``.

    Args:
        earlier: Outcomes of earlier batches of the same log, whose checkout ids cannot be reused.
        new_books: Books that are not yet stored, each with the ``seq`` from which it exists.
        new_readers: Readers that are not yet stored, each with the ``seq`` from which it exists.
    """
    log = log.select("seq", "kind", LOAN_KEY, "book_id", "reader_id", "on_date")

    def match_requests() -> DataFrame:
        requests, known_loans = run_concurrently(
            library.spark,
            lambda: _validate_requests(
                library, _add_salt_key(log), new_books, new_readers
            ),
            lambda: _get_known_loans(library, log, earlier),
        )
        return materialize(
            _match_returns_by_loan_id(union_by_name([requests, known_loans]))
        )

    matched, hot_keys, last_id = run_concurrently(
        library.spark,
        match_requests,
        lambda: find_hot_keys(log.filter(is_checkout()), "book_id"),
        lambda: library.last_ids("borrowings")["borrowings"],
    )
    open_loans = matched.filter(is_open())
    holds = open_loans.select("book_id", "until").dropna()
    closed_loans = open_loans.filter(isnotnull("closed_at"))
    max_id_observation = Observation()
    resolved = _resolve_checkouts(matched.filter(is_checkout()), holds, hot_keys)
    max_id = greatest(F.max(when(is_accepted(), col(LOAN_KEY))), lit(last_id))
    checkouts = materialize(
        resolved.observe(max_id_observation, max_id.alias("borrowings"))
    )
    accepted_checkouts = checkouts.filter(is_accepted())

    checkout_outcomes = checkouts.selectExpr(
        "seq", "'checkout' AS kind", LOAN_KEY, "status"
    )
    id_columns = LOAN_KEY, "book_id", "reader_id"
    return_exprs = "closed_on AS return_date", "closed_at IS NOT NULL AS returned"
    new_loans = accepted_checkouts.selectExpr(
        *id_columns, "on_date AS borrow_date", *return_exprs
    )
    upserts = new_loans.union(
        closed_loans.selectExpr(*id_columns, "borrow_date", *return_exprs)
    )
    return ReplayResult(
        library,
        checkout_outcomes.union(_non_checkout_outcomes(matched, accepted_checkouts)),
        {"borrowings": Merge([LOAN_KEY], joins.coalesce_if_tiny(upserts))},
        max_id_observation.get,
        checkouts=checkouts,
        stored_returns=closed_loans.select(LOAN_KEY, "closed_at"),
    )


def _add_salt_key(log: DataFrame) -> DataFrame:
    """Add the salt ``apart``: the seq if a request need not be grouped by loan id, otherwise null.

    Only three requests per id can change state: its first checkout, its first return, and the first
    return after that checkout. If any id is a hot key, all other requests are salted to avoid skew.
    """
    group_keys = log.select(coalesce(LOAN_KEY, "seq").alias("group"))
    if joins.is_tiny(log) or find_hot_keys(group_keys, "group") is None:
        return log.withColumn("apart", when(isnull(LOAN_KEY), col("seq")))
    keyed_requests = log.filter(isnotnull(LOAN_KEY) & (is_checkout() | is_return()))
    first_checkouts = (
        keyed_requests.filter(is_checkout())
        .groupBy(LOAN_KEY)
        .agg(F.min("seq").alias("proposed_at"))
    )
    by_phase = lookup_join(keyed_requests, first_checkouts, LOAN_KEY).groupBy(
        LOAN_KEY, "kind", expr("seq > proposed_at")
    )
    flagged = mark(
        deduplicate_requests(log),
        by_phase.agg(F.min("seq").alias("seq")).select("seq"),
        "decides",
    )
    salt = when(~col("decides"), col("seq"))
    return materialize(flagged.withColumn("apart", salt).drop("decides"))


def _validate_requests(
    library: Library,
    log: DataFrame,
    new_books: DataFrame | None,
    new_readers: DataFrame | None,
) -> DataFrame:
    """Return all requests, setting ``refusal`` on checkouts whose book or reader does not exist.

    A small log is validated in a single scan. For a large log, only the checkouts are joined.
    """
    if joins.fits_broadcast(log):
        return check_book_and_reader(library, log, new_books, new_readers)
    checkouts = check_book_and_reader(
        library, log.filter(is_checkout()), new_books, new_readers
    )
    return union_by_name([checkouts, log.filter(_IS_NOT_CHECKOUT)])


def _get_known_loans(
    library: Library, log: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Return the open loans relevant to the log, plus a row for each earlier use of its loan ids.

    ``is_used`` marks ids taken by a stored loan (``is_stored``) or by any checkout of an earlier
    batch. For a large history, only ids within the log's id ranges are read, and full rows are read
    only for open loans.
    """
    loans = library.borrowings.withColumn("is_stored", lit(True))
    earlier_ids = (
        None if earlier is None else earlier.filter(is_checkout()).select(LOAN_KEY)
    )
    id_usages = union_by_name([loans, earlier_ids]).withColumn("is_used", lit(True))
    if joins.fits_broadcast(id_usages):
        return id_usages.filter(is_open() | joins.is_requested(log, LOAN_KEY))
    is_in_range = joins.in_ranges(LOAN_KEY, joins.value_ranges(log, col(LOAN_KEY)))
    candidates = id_usages.select(LOAN_KEY, "is_stored", "is_used").filter(is_in_range)
    log_ids = log.select(LOAN_KEY)
    if joins.fits_broadcast(log_ids):
        used_ids = joins.filter_by_request_keys(candidates, log, LOAN_KEY)
    else:
        used_ids = joins.keyed_join(
            candidates, log_ids.dropna().distinct(), [LOAN_KEY], "left_semi"
        )
    return union_by_name(
        [
            used_ids,
            joins.prefilter_by_keys(
                library.borrowings.filter(is_open()), log, LOAN_KEY, "book_id"
            ),
        ]
    )


def _match_returns_by_loan_id(df: DataFrame) -> DataFrame:
    """Deduplicate requests and match each request and known loan to its id's closing return.

    That return's seq and date are added as ``closed_at`` and ``closed_on``. Open loans, and the one
    checkout that may use each id, also get ``until``: the seq up to which they would hold the book.
    """
    window_spec = f"PARTITION BY {LOAN_KEY}, apart ORDER BY seq"
    over_partition = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    annotated = df.selectExpr(
        "*",
        f"seq = lag(seq) OVER ({window_spec}) AS is_copy",
        f"bool_or(NOT returned) {over_partition} AS was_open",
        f"""CASE WHEN apart IS NULL AND count(is_used) {over_partition} = 0
            THEN min(CASE WHEN kind = 'checkout' THEN seq END) {over_partition} END AS proposed_at""",
    )
    with_returns = annotated.filter("is_copy IS NOT TRUE").selectExpr(
        "*",
        f"""min(CASE WHEN kind = 'return' AND (was_open OR seq > proposed_at)
            THEN struct(seq AS closed_at, on_date AS closed_on) END) {over_partition} AS closing""",
    )
    return with_returns.selectExpr(
        "* EXCEPT (apart, is_used, is_copy, was_open, proposed_at, closing)",
        "closing.*",
        f"""CASE WHEN NOT returned OR seq = proposed_at
            THEN coalesce(closing.closed_at, {MAX_SEQ}) END AS until""",
    )


def _resolve_checkouts(
    checkouts: DataFrame, holds: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Return each checkout with its ``status`` and the return that would close its loan."""
    output_columns = [
        "seq",
        LOAN_KEY,
        "book_id",
        "reader_id",
        "on_date",
        "closed_at",
        "closed_on",
    ]
    rejected = checkouts.filter("refusal IS NOT NULL").selectExpr(
        *output_columns, "refusal AS status"
    )
    claims = checkouts.filter("refusal IS NULL").selectExpr(*output_columns, "until")
    status = f"""CASE
        WHEN NOT is_free THEN 'already_on_loan'
        WHEN {LOAN_KEY} IS NULL THEN 'not_null'
        WHEN until IS NULL THEN 'unique'
        ELSE 'ok' END"""
    return rejected.union(
        resolve_claims(claims, holds, "book_id", hot_keys).selectExpr(
            *output_columns, status
        )
    )


def _non_checkout_outcomes(
    matched: DataFrame, accepted_checkouts: DataFrame
) -> DataFrame:
    """Return the outcomes of all requests other than checkouts."""
    stored_loans = matched.filter("is_stored").selectExpr(
        LOAN_KEY, "is_stored", "NULL AS opened_at"
    )
    existing_loans = stored_loans.union(
        accepted_checkouts.selectExpr(LOAN_KEY, "false", "seq")
    )
    status = """CASE
        WHEN kind IS DISTINCT FROM 'return' THEN 'bad_kind'
        WHEN (is_stored OR opened_at < seq) IS NOT TRUE THEN 'loan_not_found'
        WHEN seq = closed_at THEN 'ok'
        ELSE 'not_open' END AS status"""
    non_checkouts = matched.filter(f"seq IS NOT NULL AND {_IS_NOT_CHECKOUT}").drop(
        "is_stored"
    )
    return lookup_join(non_checkouts, existing_loans, LOAN_KEY).selectExpr(
        "seq", "kind", LOAN_KEY, status
    )


def changed_loans(library: Library, outcomes: DataFrame) -> DataFrame:
    """Return the loans that these outcomes opened (``inserted``) or only closed (``updated``)."""
    change_type = when(bool_or(is_checkout()), "inserted").otherwise("updated")
    changes = (
        outcomes.filter(is_accepted())
        .groupBy(LOAN_KEY)
        .agg(change_type.alias("change_type"))
    )
    return joins.keyed_join(library.borrowings, changes, [LOAN_KEY], "inner")
