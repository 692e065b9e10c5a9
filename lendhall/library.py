"""Immutable library state and the edits that transform it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lendhall.plans.frames import empty, union_by_name
from lendhall.plans.joins import keyed_join, lookup_join
from lendhall.schema import TABLES


class Library:
    """An immutable state of the five tables and the last id issued for each.

    Tables are loaded lazily, so a job accesses only the tables that it reads.
    ``base`` is the directory and version of the snapshot this state is based on, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        last_ids: Mapping[str, int] | None = None,
        base: tuple[str, int] | None = None,
    ):
        self.spark = spark
        self.base = base
        self.table = cache(load_table)
        self._last_ids = dict(last_ids or {})

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Library:
        """Create a library from the given tables. Omitted tables are empty."""
        unknown = tables.keys() - TABLES.keys()
        if unknown:
            raise ValueError(f"not library tables: {', '.join(sorted(unknown))}")
        return cls(
            spark,
            lambda name: (
                tables[name] if name in tables else empty(spark, TABLES[name].schema)
            ),
        )

    @property
    def authors(self) -> DataFrame:
        return self.table("authors")

    @property
    def genres(self) -> DataFrame:
        return self.table("genres")

    @property
    def books(self) -> DataFrame:
        return self.table("books")

    @property
    def readers(self) -> DataFrame:
        return self.table("readers")

    @property
    def borrowings(self) -> DataFrame:
        return self.table("borrowings")

    def keys(self, name: str) -> DataFrame:
        """Return a table's primary key column."""
        return self.table(name).select(TABLES[name].key)

    def last_ids(self, *names: str) -> dict[str, int]:
        """Return the last id issued for each named table.

        A recorded value persists after its row is deleted, so ids are never reused. If none is
        recorded, fall back to the table's maximum id, or 0 if the table is empty.
        """
        missing = [name for name in names if name not in self._last_ids]
        if missing:
            ids = union_by_name(self.keys(name).toDF(name) for name in missing)
            max_ids = ids.agg(
                *(coalesce(F.max(name), lit(0)) for name in missing)
            ).first()
            self._last_ids.update(zip(missing, max_ids))
        return {name: self._last_ids[name] for name in names}

    def edited(self, edits: Mapping[str, Edit], last_ids: Mapping[str, int]) -> Library:
        """Return a new library state with the given edits applied."""

        def load_table(name: str) -> DataFrame:
            return (
                edits[name].apply(self.table(name))
                if name in edits
                else self.table(name)
            )

        return Library(
            self.spark, load_table, {**self._last_ids, **last_ids}, self.base
        )


@dataclass(frozen=True)
class Append:
    """Append rows whose keys have never existed in the table."""

    rows: DataFrame

    def apply(self, table: DataFrame) -> DataFrame:
        return table.unionByName(self.rows)


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows`` by key and delete the keys in ``removed``.

    Keys must be non-null and unique across both inputs combined.
    """

    key: Sequence[str]
    rows: DataFrame | None = None
    removed: DataFrame | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        key_columns = list(self.key)
        changed_keys = union_by_name(
            df.select(key_columns) for df in (self.rows, self.removed) if df is not None
        )
        unchanged_rows = keyed_join(
            table, changed_keys, key_columns, "left_anti"
        ).select(table.columns)
        return (
            unchanged_rows
            if self.rows is None
            else unchanged_rows.unionByName(self.rows)
        )


@dataclass(frozen=True)
class CascadeDelete(Merge):
    """Delete the rows that reference any of the ``parents``; ``removed`` holds those rows' keys.

    Each parent is a single-column DataFrame of foreign key values. There are far fewer parent keys
    than dependent rows, so the table can usually be filtered without a shuffle.
    """

    parents: Sequence[DataFrame] = ()

    def apply(self, table: DataFrame) -> DataFrame:
        for parent_keys in self.parents:
            table = lookup_join(table, parent_keys, parent_keys.columns, "left_anti")
        return table


Edit = Append | Merge


@dataclass(frozen=True)
class Change:
    """The result of applying a batch of requests to a library.

    It stores edits rather than full tables, so the write cost is proportional to the batch size.

    Attributes:
        before: The state that the requests were applied to.
        outcomes: One row per request, with its status and the ids that it created or affected.
        edits: The edit for each changed table.
        last_ids: The last issued ids to record with the edits.
    """

    before: Library
    outcomes: DataFrame
    edits: Mapping[str, Edit]
    last_ids: Mapping[str, int] = field(default_factory=dict)

    @property
    def library(self) -> Library:
        """The library state after applying the requests."""
        return self.before.edited(self.edits, self.last_ids)
