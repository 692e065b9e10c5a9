"""Helpers for building small test tables and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendhall import Library
from lendhall.schema import FEEDS, TABLES
from lendhall.sources.filesystem import HadoopPath
from tests.one_by_one import SequentialModel

ROOT = Path(__file__).resolve().parent.parent
SCHEMAS = FEEDS | {
    prefix + name: table.schema
    for prefix in ("", "later_")
    for name, table in TABLES.items()
}

Rows = Iterable[Sequence | Mapping]


def sample_data_path(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def documented_columns(job: str) -> list[tuple[str, str]]:
    """Return the column names and types of a job's result, as listed in docs/jobs.md."""
    text = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    result_line = re.search(rf"### `{job}`\n.*?Result: ([^\n]*)", text, re.DOTALL)[1]
    return re.findall(r"`(\w+) ([^`]+)`", result_line)


def create_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table for a table or feed from mappings or tuples; omitted fields are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_library(spark: SparkSession, **tables: Rows) -> Library:
    return Library.of(
        spark, **{name: create_df(spark, name, rows) for name, rows in tables.items()}
    )


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write all tables and feeds to a folder as Parquet; those not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_feed_file(folder: Path, feed: str, rows: list) -> None:
    """Add a Parquet file with a later modification time than the feed's existing files."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    temp_path = folder / ".draft"
    pq.write_table(create_arrow_table(feed, rows), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(folder / f"{file_index}.parquet")


def read_data_folder(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def collect_column_by_seq(df: DataFrame, name: str) -> list:
    return [value for _, value in sorted(collect_tuples(df, "seq", name))]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def split_floats(rows: Iterable[tuple]) -> list[tuple[tuple, tuple]]:
        split_rows = (
            (
                tuple(
                    "<float>" if isinstance(value, float) else value for value in row
                ),
                tuple(value for value in row if isinstance(value, float)),
            )
            for row in rows
        )
        return sorted(split_rows, key=lambda row: (repr(row[0]), row[1]))

    actual_rows = split_floats(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = split_floats(expected)
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    for (exact, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        all_close = all(
            math.isclose(a, b, abs_tol=1e-14)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all_close, f"{exact}: {actual_floats} instead of {expected_floats}"


def assert_same_library(library: Library, model: SequentialModel) -> None:
    for name in TABLES:
        assert_same_rows(library.table(name), model.rows(name))
    assert library.last_ids(*TABLES) == model.last_ids


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run the action and return the ids of the Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run the action and return its total shuffle write records and bytes."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, capture_job_ids(spark, action))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    attempts = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(a.shuffleWriteRecords() for a in attempts), sum(
        a.shuffleWriteBytes() for a in attempts
    )


@contextmanager
def stop_before_snapshot(version: int) -> Iterator[None]:
    """Inject and expect a failure after a snapshot's tables are written but before its commit."""
    original_create_text = HadoopPath.create_text

    def create_text_or_fail(path: HadoopPath, text: str) -> None:
        if path.absolute().endswith(f"snapshots/{version:08d}.json"):
            raise OSError("stopped on purpose")
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(HadoopPath, "create_text", create_text_or_fail)
        yield
