"""Row version history (SCD Type 2) for a desk session, and point-in-time library snapshots."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
)

from lendhall.functions.loans import is_open
from lendhall.functions.numbers import rounded_mean
from lendhall.functions.requests import is_checkout, is_accepted, is_return
from lendhall.functions.text import truncate_to_limits
from lendhall.library import Library
from lendhall.operators.circulation import LOAN_KEY
from lendhall.operators.desk import DeskSession
from lendhall.operators.inspection import row_text
from lendhall.plans.frames import conform_to_schema, union_by_name
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregates
from lendhall.plans.scratch import materialize
from lendhall.schema import BIGINT, INT, READERS, TABLES, columns

_COUNT_COLUMNS = ("books", "authors", "readers", "genres", "borrowed", "listed_loans")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "pages", "paged_books")


@dataclass(frozen=True)
class VersionHistory:
    """The row versions of each table: its columns plus ``version``, ``from_seq`` and ``to_seq``.

    ``from_seq`` is the seq of the request that created the version, or null for a pre-existing row.
    ``to_seq`` is the seq of the request that superseded it, or null for the current version.
    """

    tables: Mapping[str, DataFrame]

    def library_before(self, seq: int) -> Library:
        """Return a snapshot of the library after all requests with a lower ``seq``."""
        has_started = isnull("from_seq") | (col("from_seq") < seq)
        has_not_ended = isnull("to_seq") | (col("to_seq") >= seq)
        return Library(
            self.tables["books"].sparkSession,
            lambda name: conform_to_schema(
                self.tables[name].filter(has_started & has_not_ended),
                TABLES[name].schema,
            ),
        )

    def as_text(self) -> DataFrame:
        """Return all versions in one DataFrame, with their values serialized as ``row_text``."""
        return union_by_name(
            self.tables[name].select(
                lit(name).alias("table_name"),
                col(table.key).alias("row_id"),
                *("version", "from_seq", "to_seq"),
                row_text(table).alias("row_text"),
            )
            for name, table in TABLES.items()
        )

    def figures_before(self, query_points: DataFrame) -> DataFrame:
        """Return the summary metrics just before each ``seq`` in ``query_points``.

        ``listed_loans`` counts the open loans whose book and reader exist. Each row contributes a
        positive delta at ``from_seq`` and a negative delta at ``to_seq``. The deltas are unioned
        with the query points and accumulated as a running sum, which avoids a range join.
        """
        intervals = self._contributions()
        closed_intervals = intervals.filter(isnotnull("to_seq"))
        deltas = union_by_name(
            [
                intervals.select(col("from_seq").alias("seq"), *_SUM_COLUMNS),
                closed_intervals.select(
                    col("to_seq").alias("seq"),
                    *((-col(n)).alias(n) for n in _SUM_COLUMNS),
                ),
            ]
        )
        net_deltas = materialize(
            deltas.groupBy("seq").agg(*(F.sum(n).alias(n) for n in _SUM_COLUMNS))
        )
        timeline = union_by_name(
            [net_deltas, query_points.select("seq", lit(True).alias("is_moment"))]
        )
        sort_order = ["seq", asc_nulls_last("is_moment")]
        totals = with_running_aggregates(
            timeline, {name: col(name) for name in _SUM_COLUMNS}, F.sum, [], sort_order
        )
        avg_pages = rounded_mean(col("pages"), col("paged_books")).alias("avg_pages")
        return (
            totals.filter("is_moment")
            .fillna(0, list(_SUM_COLUMNS))
            .select("seq", *_COUNT_COLUMNS, avg_pages)
        )

    def _contributions(self) -> DataFrame:
        """Return each row's contribution to the sums between its ``from_seq`` and ``to_seq``."""
        listed_loans = open_loans = self.tables["borrowings"].filter(is_open())
        for foreign_key, parent in TABLES["borrowings"].links.items():
            parent_starts = self.tables[parent].select(
                foreign_key, col("from_seq").alias("since")
            )
            listed_loans = lookup_join(
                listed_loans, parent_starts, foreign_key, "inner"
            )
            listed_loans = listed_loans.withColumn(
                "from_seq", greatest("from_seq", "since")
            ).drop("since")
        # An orphaned loan may be closed before its book or reader is created.
        listed_loans = listed_loans.filter(
            coalesce(col("from_seq") < col("to_seq"), lit(True))
        )
        rows_by_metric = {
            **self.tables,
            "borrowed": open_loans,
            "listed_loans": listed_loans,
        }
        page_contributions = self.tables["books"].select(
            "from_seq",
            col("pages").cast("decimal(10,0)"),
            isnotnull("pages").cast("int").alias("paged_books"),
        )
        count_contributions = (
            rows_by_metric[n].select("from_seq", "to_seq", lit(1).alias(n))
            for n in _COUNT_COLUMNS
        )
        return union_by_name([page_contributions, *count_contributions])


def session_history(session: DeskSession) -> VersionHistory:
    """Version all existing and new rows. Only loans closed in the session get a second version."""
    readers, books, loan_events = (
        change.outcomes.filter(is_accepted()) for change in session.changes.values()
    )
    inserted = {
        "readers": readers.withColumns(truncate_to_limits(READERS.limits)),
        "books": books,
    }
    for name in ("authors", "genres"):
        first_references = books.groupBy(TABLES[name].key).agg(
            F.min("seq").alias("seq")
        )
        inserted[name] = session.edits[name].rows.join(
            first_references, TABLES[name].key
        )

    upserted_loans = session.edits["borrowings"].rows
    checkouts = loan_events.filter(is_checkout()).select(LOAN_KEY, "seq")
    returns = loan_events.filter(is_return()).select(LOAN_KEY, "seq")
    new_loans = upserted_loans.join(checkouts, LOAN_KEY)
    inserted["borrowings"] = new_loans.drop("return_date").withColumn(
        "returned", lit(False)
    )

    def build_versions(name: str) -> DataFrame:
        versions = union_by_name(
            [session.before.table(name), inserted[name]]
        ).withColumn("version", lit(1))
        if name == "borrowings":
            first_versions = versions.join(
                returns.withColumnRenamed("seq", "to_seq"), LOAN_KEY, "left"
            )
            versions = union_by_name(
                [
                    first_versions,
                    upserted_loans.join(returns, LOAN_KEY).withColumn(
                        "version", lit(2)
                    ),
                ]
            )
        column_types = {field.name: field.dataType for field in TABLES[name].schema}
        schema = columns(**column_types, version=INT, from_seq=BIGINT, to_seq=BIGINT)
        return conform_to_schema(versions.withColumnRenamed("seq", "from_seq"), schema)

    return VersionHistory({name: build_versions(name) for name in TABLES})
