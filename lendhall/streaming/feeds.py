"""Streaming ingestion of request files, applying each micro-batch to a saved library.

These streams keep their state in the saved library rather than in Spark's state store. Late
requests must never be dropped, so no watermark could bound a state store, and batch jobs and
reports need access to the same tables. The checkpoint only tracks which files were read, by which
job and for which library; the journals make reprocessing a batch idempotent.

A library supports one writer at a time. Streams in the same application can still share it: a lock
serializes their writes, and each batch builds on the latest published snapshot.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass, replace
from hashlib import sha256
from itertools import count
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendhall.plans.frames import empty
from lendhall.plans.joins import estimated_bytes, coalesce_if_tiny
from lendhall.sources.editions import new_edition
from lendhall.sources.filesystem import HadoopPath, escape_glob
from lendhall.sources.snapshots import Snapshot, resume_snapshot
from lendhall.streaming.checkpoints import Checkpoint

log = logging.getLogger(__name__)

SOURCE_OPTIONS = {
    # Allows a multi-file batch to be delivered at once by moving its folder into the feed.
    "recursiveFileLookup": "true",
    # By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}
BACKFILL_FILE_BYTES = 128 * 2**20

_library_locks: dict[str, Lock] = {}


@dataclass(frozen=True)
class FeedStream:
    """A stream from a feed folder into a saved library.

    Attributes:
        post: Applies one batch to a snapshot and returns the next snapshot.
        feed_dir: The landing folder for Parquet request files, which are read oldest first.
        origin: The plain Parquet folder with the initial tables, used until a snapshot exists.
        job: The job name that identifies the owner of the checkpoint.
    """

    spark: SparkSession
    schema: StructType
    post: Callable[[Snapshot, DataFrame], Snapshot]
    feed_dir: str
    library_dir: str
    checkpoint_dir: str
    origin: str | None = None
    _: KW_ONLY
    job: str

    def snapshot(self) -> Snapshot:
        """Return the library's latest snapshot."""
        return resume_snapshot(self.spark, self.library_dir, self.origin)

    def adopt_checkpoint(self) -> None:
        """Take over the checkpoint regardless of its owner. Files it already lists are skipped."""
        Checkpoint(self.spark, self.checkpoint_dir, self.job).claim(
            self.snapshot(), adopt=True
        )

    def start(
        self,
        every: str | None = None,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the stream, limiting each micro-batch by either ``max_files`` or ``max_bytes``.

        If ``every`` is a trigger interval such as ``"1 minute"``, the stream keeps running.
        Otherwise it stops after processing the files currently available. If the library is rolled
        back while the stream is running, the stream fails before applying another batch.

        Raises:
            CheckpointMismatchError: The checkpoint belongs to another job or library, or the
                library has since been rolled back.
        """
        checkpoint, current_snapshot = (
            Checkpoint(self.spark, self.checkpoint_dir, self.job),
            self.snapshot(),
        )
        checkpoint.claim(current_snapshot)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            nonlocal current_snapshot
            # Read the batch's files in the caller's session to get size statistics, pruning and
            # adaptive query execution, none of which apply to the foreachBatch DataFrame.
            if file_paths := _collect_file_paths(batch_df):
                requests = self.spark.read.schema(self.schema).parquet(*file_paths)
                with self._library_lock():
                    base_snapshot = current_snapshot.latest()
                    if base_snapshot.version > current_snapshot.version:
                        checkpoint.claim(base_snapshot)
                    current_snapshot = self.post(base_snapshot, requests)
                checkpoint.record(current_snapshot)
                summary = (
                    current_snapshot.label
                    if current_snapshot.version > base_snapshot.version
                    else "nothing new"
                )
                log.info(
                    "%s: %s; at snapshot %d",
                    self.job,
                    summary,
                    current_snapshot.version,
                )

        HadoopPath(self.spark, self.feed_dir).make_folder()
        stream_reader = self.spark.readStream.schema(self.schema).options(
            **SOURCE_OPTIONS
        )
        if max_files:
            stream_reader = stream_reader.option("maxFilesPerTrigger", max_files)
        if max_bytes:
            stream_reader = stream_reader.option("maxBytesPerTrigger", max_bytes)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_reader.parquet(self.feed_dir)
            .select(col("_metadata.file_path").alias("file"))
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self,
        max_files: int | None = None,
        every: str | None = None,
        max_bytes: int | None = None,
    ) -> Snapshot:
        """Process all available files and return the resulting snapshot.

        If ``every`` is set, keep processing new files until the stream is stopped.
        """
        base_snapshot = self.snapshot()
        self.start(every, max_files, max_bytes).awaitTermination()
        if (
            Checkpoint(self.spark, self.checkpoint_dir, self.job).receipt().version
            > base_snapshot.version
        ):
            return base_snapshot.latest()
        # An empty batch creates the job's tables on the first run and is a no-op afterwards.
        with self._library_lock():
            return self.post(base_snapshot.latest(), empty(self.spark, self.schema))

    def backfill(self, recorded_df: DataFrame, num_batches: int) -> Snapshot:
        """Replay a recorded feed in consecutive ``seq`` ranges instead of reading ``feed_dir``.

        The sorted feed is staged under a hash of the requests, the job and the library path. A
        rerun resumes where the previous run stopped, or restarts with a new checkpoint if the
        library no longer contains the applied batches.
        """
        if num_batches < 1:
            raise ValueError("at least one batch is needed")
        checksum = F.sum(xxhash64("seq").cast("decimal(28,0)"))
        feed_fingerprint = (
            coalesce_if_tiny(recorded_df.select("seq"))
            .agg(F.count("*"), checksum)
            .first()
        )
        owner = self.job, HadoopPath(self.spark, self.library_dir).absolute()
        backfill_id = sha256(repr((*feed_fingerprint, *owner)).encode()).hexdigest()[
            :32
        ]
        folder = f"{self.checkpoint_dir}/backfills/{backfill_id}"
        feed_path = HadoopPath(self.spark, f"{folder}/feed")
        if not feed_path.exists():
            with new_edition(self.spark, folder, ["feed"]) as staging_dir:
                _write_ordered_batches(recorded_df, f"{staging_dir}/feed", num_batches)

        snapshot = self.snapshot()
        candidates = (
            Checkpoint(self.spark, f"{folder}/checkpoint-{n}", self.job)
            for n in count(1)
        )
        checkpoint = next(
            candidate for candidate in candidates if not candidate.objection(snapshot)
        )
        stream = replace(
            self, feed_dir=f"{folder}/feed", checkpoint_dir=checkpoint.folder
        )
        return stream.catch_up(max(len(_list_data_files(feed_path)) // num_batches, 1))

    def _library_lock(self) -> Lock:
        return _library_locks.setdefault(
            HadoopPath(self.spark, self.library_dir).absolute(), Lock()
        )


def _collect_file_paths(batch_df: DataFrame) -> list[str]:
    """Collect the distinct paths in the ``file`` column in one pass, without a shuffle."""
    observation = Observation()
    batch_df.observe(observation, collect_set("file").alias("uris")).write.save(
        None, "noop", "append"
    )
    return sorted(escape_glob(unquote(uri)) for uri in observation.get["uris"])


def _write_ordered_batches(
    recorded_df: DataFrame, folder: str, num_batches: int
) -> None:
    """Write files range-partitioned by ``seq``, with mtimes set so a stream reads them in order."""
    spark = recorded_df.sparkSession
    files_per_batch = (
        estimated_bytes(recorded_df) // (num_batches * BACKFILL_FILE_BYTES) + 1
    )
    recorded_df.repartitionByRange(num_batches * files_per_batch, "seq").write.parquet(
        folder
    )
    names = _list_data_files(HadoopPath(spark, folder))
    for mtime, name in enumerate(names, int(time.time()) - len(names)):
        HadoopPath(spark, f"{folder}/{name}").set_modified(mtime)


def _list_data_files(folder: HadoopPath) -> list[str]:
    """List the Spark part files in a folder, sorted by partition number."""
    names = [name for name in folder.names() if name.startswith("part-")]
    return sorted(names, key=lambda name: int(name.split("-")[1]))
