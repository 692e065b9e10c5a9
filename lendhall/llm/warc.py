"""Write pages to a sharded WARC archive and read them back.

File names and contents are deterministic, regardless of input partitioning. Each task writes to a
temporary file and renames it on completion, so retried or duplicate tasks are safe. The manifest
commits the archive, and only the files it lists belong to the archive.

Tasks access the folder through ``pyarrow.fs``, so it can be on any file system supported by both
PyArrow and Spark.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)

from lendhall.llm.corpus import deduplicate_by_id
from lendhall.llm.tasks import Columns, map_batches, map_partitions, settle
from lendhall.llm.warc_records import (
    Page,
    Record,
    build_warcinfo_member,
    build_page_member,
    read_records,
)
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregate
from lendhall.sources.filesystem import HadoopPath

MANIFEST_SCHEMA = (
    "file string, first_page_id bigint, last_page_id bigint, pages bigint, bytes bigint,"
    " sha256 string"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string,"
    " payload_bytes bigint, payload_digest string, payload binary, offset bigint, file string"
)
_BUFFER_BYTES = 4 * 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    revisit_bytes: int = 1000,
    shards: int | None = None,
) -> DataFrame:
    """Write one record per page, ordered by ``page_id``, and return the manifest.

    Uses only the ``page_id``, ``url`` and ``html`` columns. Null HTML is written as an empty
    payload, and a null or empty URL is read back as null. Rows with a null id are dropped, and the
    rest are deduplicated by id. Empty input produces an archive with no files.

    Args:
        folder: Output directory. Must not already contain an archive; leftover files from an
            interrupted run are harmless.
        date: Capture timestamp written to every record.
        file_bytes: Maximum compressed file size. A file with a single page may exceed it.
        revisit_bytes: Minimum payload size for deduplication. Identical payloads are stored once,
            in the page with the highest id; the other pages become revisit records.
        shards: Number of id ranges, balanced by data size, to write in parallel. Defaults to the
            square root of the total size in MiB, which gives 10,000 shards at 100 TB.
    """
    spark = pages.sparkSession
    folder = HadoopPath(spark, folder).absolute()
    if HadoopPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = deduplicate_by_id(
        pages.select("page_id", "url", payload), "page_id", ["payload"]
    )
    size = length("payload").cast("bigint")
    digest = sha2("payload", 256)
    metadata = settle(
        pages.select("page_id", "url", size.alias("size"), digest.alias("digest"))
    )

    # Sort each revisit marker row directly before its page, so payloads are shuffled only once.
    lower_bounds = _shard_lower_bounds(metadata, shards)
    sorted_rows = (
        union_by_name(
            [pages, _find_revisits(metadata.filter(col("size") >= revisit_bytes))]
        )
        .withColumn("shard", _range_index(col("page_id"), lower_bounds))
        .repartitionById(len(lower_bounds), "shard")
        .sortWithinPartitions("page_id", isnull("original_id"))
    )
    writer = _ShardWriter(folder, date, file_bytes)
    temp_path = f"{folder}/manifest-{uuid4().hex}.open"
    map_partitions(sorted_rows, writer.write, MANIFEST_SCHEMA).write.json(temp_path)
    HadoopPath(spark, temp_path).rename(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with schema ``MANIFEST_SCHEMA``."""
    if not HadoopPath(spark, f"{folder}/manifest").exists():
        raise FileNotFoundError(f"{folder} holds no complete archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's pages with schema ``RECORD_SCHEMA``, streaming one file per task.

    The read fails if a record has an invalid length or digest, or if a file does not match its
    manifest entry.
    """
    manifest = read_manifest(spark, folder)
    folder = HadoopPath(spark, folder).absolute()

    def read_files(entries: pa.RecordBatch) -> Iterator[Columns]:
        for entry in entries.to_pylist():
            for records in _batch_records(_read_file(folder, entry)):
                columns = dict(zip(Record._fields, zip(*records)))
                yield columns | {"file": [entry["file"]] * len(records)}

    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return map_batches(partitioned_manifest, read_files, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, source_column: str, name: str) -> DataFrame:
    """Add column ``name`` with ``source_column`` from the response that each revisit refers to.

    The new column is null for response records.
    """
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to_record"), col(source_column).alias(name)
    )
    revisits = records.filter(col("record_type") == "revisit")
    return union_by_name(
        [responses, lookup_join(revisits, originals, "refers_to_record")]
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return pages with a duplicate payload, with the id and URL of the page that stores it."""
    page = struct(col("page_id").alias("original_id"), col("url").alias("original_url"))
    originals = (
        metadata.groupBy("digest")
        .agg(F.max(page).alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    matched = lookup_join(metadata, originals, "digest", "inner").select(
        "page_id", "original.*"
    )
    return matched.filter(col("page_id") != col("original_id"))


def _shard_lower_bounds(metadata: DataFrame, shards: int | None) -> list[int]:
    """Return the minimum page id of each shard.

    Uses exact running totals because sampled boundaries would be nondeterministic.
    """
    header_bytes = 512
    weights = metadata.select("page_id", (col("size") + header_bytes).alias("weight"))
    total_bytes = weights.agg(F.sum("weight")).first()[0]
    if not total_bytes:
        return [0]
    shard_bytes = math.ceil(
        total_bytes / (shards or math.ceil(math.sqrt(total_bytes / 2**20)))
    )
    cumulative = with_running_aggregate(
        weights, "end", F.sum, col("weight"), [], ["page_id"]
    )
    shard = expr(f"(end - weight) div {shard_bytes}")
    return sorted(
        row[1] for row in cumulative.groupBy(shard).agg(F.min("page_id")).collect()
    )


def _range_index(key: Column, lower_bounds: list[int]) -> Column:
    """Binary search the sorted ``lower_bounds`` for the index of the last bound <= ``key``."""
    steps = lit([2**power for power in reversed(range(len(lower_bounds).bit_length()))])
    bounds = lit(lower_bounds)
    return aggregate(
        steps,
        lit(0),
        lambda index, step: index
        + when(get(bounds, index + step) <= key, step).otherwise(0),
    )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    date: str
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Write a partition's files and yield their manifest entries."""
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for stem, members in groupby(
                self._roll(shard, self._members(shard_rows)), itemgetter(0)
            ):
                entry = self._write_file(stem, members)
                yield {name: [value] for name, value in entry.items()}

    def _members(self, rows: Iterable[dict]) -> Iterator[tuple[int, bytes]]:
        original = None
        for row in rows:
            if row["original_id"] is not None:
                original = Page(row["original_id"], row["original_url"])
                continue
            page = Page(row["page_id"], row["url"])
            yield page.page_id, build_page_member(
                page, row["payload"], self.date, original
            )
            original = None

    def _roll(
        self, shard: int, members: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[str, int, bytes]]:
        """Yield ``(file stem, page id, member)``, rolling over to a new file at the size limit.

        A ``warcinfo`` record is prepended to the first member of each file.
        """
        file_count, remaining_bytes = 0, 0
        for page_id, member in members:
            if len(member) > remaining_bytes:
                stem = f"part-{shard:05d}-{file_count:05d}"
                member = (
                    build_warcinfo_member(self.date, hashlib.sha256(member).hexdigest())
                    + member
                )
                file_count = file_count + 1
                remaining_bytes = self.file_bytes
            remaining_bytes -= len(member)
            yield stem, page_id, member

    def _write_file(self, stem: str, members: Iterable[tuple[str, int, bytes]]) -> dict:
        filesystem, root = _open_filesystem(self.folder)
        temp_path = f"{root}/{stem}-{uuid4().hex}.open"
        checksum = hashlib.sha256()
        entry = {"pages": 0, "bytes": 0}
        filesystem.create_dir(root)
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for _, page_id, member in members:
                stream.write(member)
                checksum.update(member)
                entry.setdefault("first_page_id", page_id)
                entry["last_page_id"] = page_id
                entry["pages"] += 1
                entry["bytes"] += len(member)
        # The name includes the checksum, so an existing file with this name has identical content.
        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if filesystem.get_file_info(f"{root}/{file_name}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{root}/{file_name}")
        return entry | {"file": file_name, "sha256": checksum.hexdigest()}


def _open_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    if urlsplit(folder).scheme == "file":
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _read_file(folder: str, entry: dict) -> Iterator[Record]:
    filesystem, root = _open_filesystem(folder)
    path, page_count = f"{root}/{entry['file']}", 0
    with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as stream:
        for page_count, record in enumerate(read_records(stream), 1):
            yield record
    if (page_count, filesystem.get_file_info(path).size) != (
        entry["pages"],
        entry["bytes"],
    ):
        raise ValueError(f"{entry['file']} differs from its manifest entry")


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.payload or b"") + len(record.record_id)
        if batch_bytes >= _BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
