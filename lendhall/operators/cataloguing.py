"""Add books to the catalogue, resolving their authors and genres by name."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from lendhall.functions.requests import is_accepted
from lendhall.functions.text import truncate_to_limits, too_long
from lendhall.library import Append, Change, Library
from lendhall.plans.frames import conform_to_schema, deduplicate_requests, union_by_name
from lendhall.plans.joins import lookup_join, prefilter_by_keys
from lendhall.plans.ordering import assign_ids
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize
from lendhall.schema import AUTHORS, BOOKS, GENRES, UNKNOWN_COUNTRY, Table

REQUEST_LIMITS = {
    "title": BOOKS.limits["title"],
    "author_name": AUTHORS.limits["name"],
    "genre_name": GENRES.limits["name"],
}


@dataclass(frozen=True)
class NameLookup:
    """A name-to-id lookup for the names in a batch, resolved against one table.

    Attributes:
        entries: ``name``, the table's primary key, and ``created_at``, the seq of the request that
            creates the row (null for an existing name).
    """

    table: Table
    entries: DataFrame
    last_ids: Mapping[str, int]

    def ids_by(self, name_column: str) -> DataFrame:
        return self.entries.select(col("name").alias(name_column), self.table.key)

    def edits(self) -> dict[str, Append]:
        new_rows = self.entries.filter(isnotnull("created_at"))
        if self.table is AUTHORS:
            new_rows = new_rows.withColumn("country", lit(UNKNOWN_COUNTRY))
        return {self.table.name: Append(conform_to_schema(new_rows, self.table.schema))}


def find_or_create(
    library: Library, table: Table, requests: DataFrame, name: str
) -> NameLookup:
    """Resolve the column ``name`` of the accepted requests to ids by exact match.

    If several existing rows share a name, the lowest id is used. Unknown names are assigned new ids
    in order of first appearance.
    """
    requested = requests.filter(is_accepted()).select(col(name).alias("name"), "seq")
    existing = library.table(table.name).select(
        "name", col(table.key).alias("stored_id")
    )
    names = (
        union_by_name([requested, prefilter_by_keys(existing, requested, "name")])
        .groupBy("name")
        .agg(F.min("seq").alias("seq"), F.min("stored_id").alias("stored_id"))
        .filter(isnotnull("seq"))
    )
    is_new = isnull("stored_id")
    id_sequence = when(is_new, table.name)
    with_ids, last_ids = assign_ids(
        names, "new_id", id_sequence, library.last_ids(table.name)
    )
    entries = with_ids.select(
        "name",
        coalesce("stored_id", "new_id").alias(table.key),
        when(is_new, col("seq")).alias("created_at"),
    )
    return NameLookup(table, entries, last_ids)


def _validate_text_fields(requests: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Deduplicate requests, set ``status`` from required text fields and truncate accepted values."""
    status = when(too_long(limits), "too_long")
    for column in limits:
        status = status.when(isnull(column), "not_null")
    truncated_columns = {
        column: when(is_accepted(), truncated).otherwise(col(column))
        for column, truncated in truncate_to_limits(limits).items()
    }
    return (
        deduplicate_requests(requests)
        .withColumn("status", status.otherwise("ok"))
        .withColumns(truncated_columns)
    )


def validate_book_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate book requests and set ``status`` to ``too_long``, ``not_null`` or ``ok``."""
    return _validate_text_fields(requests, REQUEST_LIMITS)


def _resolve_name_requests(
    library: Library, table: Table, requests: DataFrame
) -> Change:
    validated = _validate_text_fields(
        requests.select("seq", "name"), {"name": table.limits["name"]}
    )
    name_lookup = find_or_create(library, table, validated, "name")
    status = (
        when(~is_accepted(), col("status"))
        .when(col("seq") == col("created_at"), "created")
        .otherwise("existing")
    )
    resolved = lookup_join(validated, name_lookup.entries, "name")
    outcomes = resolved.select("seq", status.alias("status"), table.key)
    return Change(library, outcomes, name_lookup.edits(), name_lookup.last_ids)


def resolve_authors(library: Library, requests: DataFrame) -> Change:
    """Resolve requests (``seq``, ``name``) to author ids, creating any missing authors.

    The status is ``created``, ``existing``, ``too_long`` or ``not_null``.
    """
    return _resolve_name_requests(library, AUTHORS, requests)


def resolve_genres(library: Library, requests: DataFrame) -> Change:
    """Resolve requests (``seq``, ``name``) to genre ids, creating any missing genres.

    The status is ``created``, ``existing``, ``too_long`` or ``not_null``.
    """
    return _resolve_name_requests(library, GENRES, requests)


def add_books(library: Library, requests: DataFrame) -> Change:
    """Add one book per valid request, finding or creating its author and genre by name.

    Requests are validated first, so a rejected book creates no author or genre. An existing title
    is added as another copy. The outcomes are the requests with their status and ids.
    """
    library = library.edited({}, library.last_ids("authors", "genres", "books"))
    validated = validate_book_requests(requests)
    id_sequence = when(is_accepted(), "books")
    authors, genres, (with_ids, last_book_id) = run_concurrently(
        library.spark,
        lambda: find_or_create(library, AUTHORS, validated, "author_name"),
        lambda: find_or_create(library, GENRES, validated, "genre_name"),
        lambda: assign_ids(
            validated, "book_id", id_sequence, library.last_ids("books")
        ),
    )
    books = lookup_join(
        with_ids.filter(is_accepted()), authors.ids_by("author_name"), "author_name"
    )
    books = lookup_join(books, genres.ids_by("genre_name"), "genre_name")
    outcomes = materialize(union_by_name([books, with_ids.filter(~is_accepted())]))
    new_books = Append(conform_to_schema(outcomes.filter(is_accepted()), BOOKS.schema))
    return Change(
        library,
        outcomes,
        {**authors.edits(), **genres.edits(), "books": new_books},
        {**authors.last_ids, **genres.last_ids, **last_book_id},
    )
