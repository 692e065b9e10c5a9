"""Atomic multi-table snapshots on plain Parquet.

A snapshot folder has this layout::

    tables/books/00000001-3f2a.../   immutable Parquet files
    snapshots/00000001.json          manifest: each table's data folders and the last issued ids

A snapshot is committed by its JSON manifest, which is written last. A run that fails earlier leaves
only unreferenced data folders. Nothing is overwritten or deleted, so readers see a consistent state
and earlier snapshots stay readable. A single writer is assumed; a concurrent writer fails when it
finds that its snapshot version already exists.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from lendhall.library import Append, Edit, Library, Merge
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import keyed_join, coalesce_if_tiny
from lendhall.plans.parallel import for_each
from lendhall.schema import TABLES
from lendhall.sources.filesystem import HadoopPath
from lendhall.sources.tables import read_table

# A table's appended folders, or its patches, are compacted when their count exceeds this limit.
MAX_FOLDERS = 16
# Patches are merged into the base table once they exceed both this size and this fraction of it.
MAX_PATCH_BYTES = 64 * 2**20
MAX_PATCH_SHARE = 0.05

# Sort order within each file. Desk queries mostly filter on the few open loans and on recent ids
# and timestamps. Clustering those rows lets Parquet statistics skip the rest.
FILE_SORT_COLUMNS = {
    "borrowings": ["returned", "borrowing_id"],
    "circulation_outcomes": ["kind", "borrowing_id"],
    "loan_pairs": ["borrowing_id"],
    "loan_pair_requests": ["kind", "borrowing_id"],
    "reader_visits": ["last_time"],
    "reader_visit_requests": ["desk_time"],
}

# Maps each table name to a full replacement DataFrame or an edit of its current rows.
Writes = Mapping[str, DataFrame | Edit]


class IncompleteSnapshotError(Exception):
    """The folder has no committed snapshot, or does not have the requested version."""


@dataclass(frozen=True)
class SavedTable:
    """A table's manifest entry: base data in ``parts``, overridden by key by later ``patches``.

    ``version`` is the snapshot that last wrote to the table.
    """

    schema: str
    parts: Sequence[str]
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    version: int = 0


@dataclass(frozen=True)
class Snapshot:
    """One version of a snapshot folder. Version 0 is the state before the first commit.

    Attributes:
        origin: The plain Parquet folder each library table is read from until it is first modified.
        label: A description of the operation that created this snapshot.
        reached: The ``seq`` high-water mark of each journal; nothing beyond it has been applied.
        replaced_at: The latest version that was not derived from its predecessor.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    label: str = ""
    origin: str | None = None
    last_ids: Mapping[str, int] = field(default_factory=dict)
    reached: Mapping[str, int] = field(default_factory=dict)
    tables: Mapping[str, SavedTable] = field(default_factory=dict)
    replaced_at: int = 0

    @cached_property
    def library(self) -> Library:
        base = (self.folder, self.version) if self.version else None
        return Library(self.spark, self.read, self.last_ids, base)

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name in TABLES and name not in self.tables:
            return read_table(self.spark, self.origin, name)
        return self._rows(self.tables[name])

    def get(self, name: str) -> DataFrame | None:
        """Read a job-maintained table, or return None if it has not been saved yet."""
        return self.read(name) if name in self.tables else None

    def latest(self) -> Snapshot:
        """Return the folder's latest snapshot, or this one if nothing newer has been published."""
        is_stale = _manifest_path(self.spark, self.folder, self.version + 1).exists()
        return open_snapshot(self.spark, self.folder) if is_stale else self

    def paths(self, parts: Sequence[str]) -> list[str]:
        """Resolve data folders to full paths. Own parts are relative, so the folder can move."""
        return [
            f"{self.folder}/{part}" if part.startswith("tables/") else part
            for part in parts
        ]

    def with_own_copies(self, names: Sequence[str]) -> Snapshot:
        """Return this snapshot with copies of the named tables that are still read from the origin.

        The copies are committed only when a snapshot is published on top of this one.
        """
        origin_tables = [name for name in names if name not in self.tables]
        copies = {
            name: self._save_whole(name, self.read(name)) for name in origin_tables
        }
        return replace(self, tables={**self.tables, **copies})

    def publish(
        self,
        label: str,
        writes: Writes,
        last_ids: Mapping[str, int] | None = None,
        reached: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Commit the next snapshot. Tables and metadata that are not provided carry over."""
        HadoopPath(self.spark, f"{self.folder}/snapshots").make_folder()
        saved = for_each(
            self.spark, writes, lambda name: self._save(name, writes[name])
        )
        written = {
            name: replace(table, version=self.version + 1)
            for name, table in saved.items()
        }
        published = replace(
            self,
            version=self.version + 1,
            label=label,
            last_ids={**self.last_ids, **(last_ids or {})},
            reached={**self.reached, **(reached or {})},
            tables={**self.tables, **written},
        )
        manifest = {
            "label": published.label,
            "origin": published.origin,
            "last_ids": published.last_ids,
            "reached": published.reached,
            "replaced_at": published.replaced_at,
            "tables": {name: asdict(table) for name, table in published.tables.items()},
        }
        manifest_json = json.dumps(manifest, indent=1)
        _manifest_path(self.spark, self.folder, published.version).create_text(
            manifest_json
        )
        return published

    def _save(self, name: str, write: DataFrame | Edit) -> SavedTable:
        if isinstance(write, DataFrame):
            return self._save_whole(name, write)
        if name not in self.tables:
            initial_df = write.apply(self.read(name)) if name in TABLES else write.rows
            return self._save_whole(name, initial_df)
        if isinstance(write, Append):
            return self._save_appended(name, write)
        return self._save_merged(name, write)

    def _save_whole(self, name: str, rows: DataFrame) -> SavedTable:
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in rows.dtypes
        )
        return SavedTable(schema, [self._write(name, rows)])

    def _save_appended(self, name: str, edit: Append) -> SavedTable:
        table = self.tables[name]
        parts = [*table.parts, self._write(name, edit.rows)]
        if len(parts) > MAX_FOLDERS:
            parts.sort(key=self._size, reverse=True)
            large_parts = parts[: MAX_FOLDERS // 2]
            small_parts = parts[MAX_FOLDERS // 2 :]
            parts = [
                *large_parts,
                self._write(name, self._scan(table.schema, small_parts)),
            ]
        return replace(table, parts=parts)

    def _save_merged(self, name: str, edit: Merge) -> SavedTable:
        table = self.tables[name]
        if table.patches and list(table.key) != list(edit.key):
            return self._save_whole(name, edit.apply(self._rows(table)))
        changes = []
        if edit.rows is not None:
            changes.append(edit.rows.withColumn("_removed", lit(False)))
        if edit.removed is not None:
            changes.append(edit.removed.select(*edit.key, lit(True).alias("_removed")))
        patch_df = union_by_name(changes).withColumn("_version", lit(self.version))
        table = replace(
            table, patches=[*table.patches, self._write(name, patch_df)], key=edit.key
        )
        patch_bytes = self._size(*table.patches)
        if (
            patch_bytes > MAX_PATCH_BYTES
            and patch_bytes > MAX_PATCH_SHARE * self._size(*table.parts)
        ):
            return self._save_whole(name, self._rows(table))
        if len(table.patches) > MAX_FOLDERS:
            return replace(
                table, patches=[self._write(name, self._latest_patches(table))]
            )
        return table

    def _rows(self, table: SavedTable) -> DataFrame:
        base_df = self._scan(table.schema, table.parts)
        if not table.patches:
            return base_df
        patched_keys = self._scan(table.schema, table.patches).select(*table.key)
        unpatched_df = keyed_join(base_df, patched_keys, table.key, "left_anti").select(
            base_df.columns
        )
        patched_df = (
            self._latest_patches(table).filter(~col("_removed")).select(base_df.columns)
        )
        return unpatched_df.union(patched_df)

    def _latest_patches(self, table: SavedTable) -> DataFrame:
        patches_df = self._scan(
            f"{table.schema}, _removed boolean, _version int", table.patches
        )
        if len(table.patches) == 1:
            return patches_df
        # Keys are unique within each patch.
        newest_first = Window.partitionBy(*table.key).orderBy(desc("_version"))
        ranked_df = coalesce_if_tiny(patches_df).withColumn(
            "_age", row_number().over(newest_first)
        )
        return ranked_df.filter(col("_age") == 1).drop("_age")

    def _write(self, name: str, rows: DataFrame) -> str:
        part = f"tables/{name}/{self.version + 1:08d}-{uuid4().hex}"
        if name in FILE_SORT_COLUMNS and set(FILE_SORT_COLUMNS[name]) <= set(
            rows.columns
        ):
            rows = rows.sortWithinPartitions(FILE_SORT_COLUMNS[name])
        rows.write.parquet(f"{self.folder}/{part}")
        return part

    def _scan(self, schema: str, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self.paths(parts))

    def _size(self, *parts: str) -> int:
        return sum(HadoopPath(self.spark, path).size() for path in self.paths(parts))


def _manifest_path(spark: SparkSession, folder: str, version: int) -> HadoopPath:
    return HadoopPath(spark, f"{folder}/snapshots/{version:08d}.json")


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """List the committed snapshot versions in a folder, oldest first."""
    names = HadoopPath(spark, f"{folder}/snapshots").names()
    return sorted(int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name))


def open_snapshot(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open the given snapshot version, defaulting to the latest."""
    if version is None:
        version = max(list_versions(spark, folder), default=1)
    manifest_path = _manifest_path(spark, folder, version)
    if not manifest_path.exists():
        raise IncompleteSnapshotError(f"{folder} holds no finished snapshot {version}")
    manifest = json.loads(manifest_path.read_text())
    tables = {
        name: SavedTable(**table) for name, table in manifest.pop("tables").items()
    }
    return Snapshot(spark, folder, version, tables=tables, **manifest)


def _is_snapshot_folder(spark: SparkSession, folder: str | None) -> bool:
    return folder is not None and HadoopPath(spark, f"{folder}/snapshots").exists()


def resume_snapshot(
    spark: SparkSession, folder: str, origin: str | None = None
) -> Snapshot:
    """Return the folder's latest snapshot, or initialize one from the library in ``origin``.

    The origin is read-only. Its files are referenced until a table is rewritten, so they must not
    be moved or deleted.
    """
    versions = list_versions(spark, folder)
    if versions:
        return open_snapshot(spark, folder, versions[-1])
    origin = origin and HadoopPath(spark, origin).absolute()
    if origin == HadoopPath(spark, folder).absolute() or not _is_snapshot_folder(
        spark, origin
    ):
        return Snapshot(spark, folder, origin=origin)
    source = open_snapshot(spark, origin)
    tables = {
        name: replace(
            table, parts=source.paths(table.parts), patches=source.paths(table.patches)
        )
        for name, table in source.tables.items()
    }
    return replace(source, folder=folder, tables=tables)


def open_library(
    spark: SparkSession, folder: str | None = None, version: int | None = None
) -> Library:
    """Open a library from a snapshot folder or plain Parquet folder; empty if ``folder`` is None.

    Raises:
        IncompleteSnapshotError: A save was started in the folder but none was committed.
    """
    if version is not None or _is_snapshot_folder(spark, folder):
        return open_snapshot(spark, folder, version).library
    return Library(spark, lambda name: read_table(spark, folder, name))


def save_library(
    library: Library,
    folder: str,
    journals: Writes | None = None,
    reached: Mapping[str, int] | None = None,
) -> Snapshot:
    """Write all five tables and their last issued ids as the next snapshot of ``folder``.

    A library opened from this folder keeps the journals and derived tables of its base snapshot, so
    no request is applied twice. Any other library starts without them, because they describe
    requests it never processed. It may supply its own ``journals``, with their high-water marks in
    ``reached``.
    """
    spark = library.spark
    latest_version = max(list_versions(spark, folder), default=0)
    base_snapshot = Snapshot(spark, folder)
    if library.base:
        base_folder, base_version = library.base
        is_same_folder = (
            HadoopPath(spark, base_folder).absolute()
            == HadoopPath(spark, folder).absolute()
        )
        if is_same_folder and _manifest_path(spark, folder, base_version).exists():
            base_snapshot = open_snapshot(spark, folder, base_version)
    if base_snapshot.version != latest_version:
        base_snapshot = replace(
            base_snapshot, version=latest_version, replaced_at=latest_version + 1
        )
    tables = {**for_each(spark, TABLES, library.table), **(journals or {})}
    return base_snapshot.publish("save", tables, library.last_ids(*TABLES), reached)
