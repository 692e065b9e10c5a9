"""Utilities for running this package's NumPy code in Spark tasks and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendhall.plans.joins import estimated_bytes
from lendhall.plans.scratch import materialize, new_shared_path, scratch_scope
from lendhall.sources.filesystem import HadoopPath

Columns = Mapping[str, Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPRESSION_CONF = "spark.sql.parquet.compression.codec"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CODE_ARCHIVE = "lendhall-code.zip"
_ROW_GROUP_BYTES = 128 * 2**20
_code_upload_lock = Lock()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to array."""
    prepare_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker outlives the task, and Arrow would otherwise retain its largest batch's memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``map_partitions`` with a function that processes one batch at a time."""
    return map_partitions(
        rows,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores only if the input is a single small file.

    Such a file usually has one row group, which is read by a single task. The shuffle is only
    worthwhile before work that costs far more per byte, such as tokenization.
    """
    if estimated_bytes(rows) > _ROW_GROUP_BYTES or len(rows.inputFiles()) != 1:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def settle(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared directory and delete the upstream shuffle files.

    Spark otherwise keeps shuffle files until a later garbage collection, so a multi-stage operator
    would hold several copies of the corpus on the executors' disks at once.
    """
    with _override_write_conf(rows.sparkSession, compression):
        return materialize(rows)


def save(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Like ``settle``, but write to a new, caller-managed ``path`` with the given write options."""
    with _override_write_conf(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_write_conf(
    spark: SparkSession, compression: str | None = None
) -> Iterator[None]:
    original = {
        key: spark.conf.get(key) for key in (_SHUFFLE_CLEANUP_CONF, _COMPRESSION_CONF)
    }
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    spark.conf.set(_COMPRESSION_CONF, compression or original[_COMPRESSION_CONF])
    try:
        yield
    finally:
        for key, value in original.items():
            spark.conf.set(key, value)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, build())


@contextmanager
def shipped(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors, which may not have it installed, and cap the Arrow batch size.

    An executor holds several copies of each task's batch, off-heap and in the Python worker, and
    Spark allows batches of up to 64 MB by default. A limit already set on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * 2**20)
    sc = spark.sparkContext
    with _code_upload_lock:
        if not any(name.endswith(f"/{_CODE_ARCHIVE}") for name in sc.listFiles):
            sc.addPyFile(_write_code_archive(spark))


def _write_code_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("lendhall"), "lendhall"):
            archive.writestr(name, source)
    archive_dir = new_shared_path(spark, "code")
    archive_path = HadoopPath(spark, f"{archive_dir}/{_CODE_ARCHIVE}")
    archive_path.create(buffer.getvalue())
    HadoopPath(spark, archive_dir).remove_on_exit()
    return archive_path.absolute()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
