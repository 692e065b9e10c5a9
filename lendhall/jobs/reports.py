"""Reports on the catalogue, readers and open loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lendhall import ledger
from lendhall.jobs.common import (
    resolve_output_dir,
    read_requests_by_kind,
    load_library_snapshot,
)
from lendhall.operators import author_counts, reports
from lendhall.plans.frames import union_by_name
from lendhall.plans.parallel import for_each
from lendhall.sources.editions import new_edition
from lendhall.sources.snapshots import open_library
from lendhall.sources.tables import read_feed


def book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List books with their author and genre names."""
    return reports.book_catalog(open_library(spark, data_dir))


def list_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readers with their contact details."""
    return reports.list_readers(open_library(spark, data_dir))


def list_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List genres by id."""
    return reports.list_genres(open_library(spark, data_dir))


def genre_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per genre."""
    return reports.genre_book_counts(open_library(spark, data_dir))


def author_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per author record."""
    return reports.author_book_counts(open_library(spark, data_dir))


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open loans with their reader and book, oldest first."""
    return reports.open_loans(open_library(spark, data_dir))


def prolific_authors(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """List authors whose book count exceeds ``more_than``, highest count first."""
    return reports.prolific_authors(open_library(spark, data_dir), more_than)


def oldest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books from each author's earliest publication year."""
    return reports.oldest_books(open_library(spark, data_dir))


def author_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by book count."""
    return reports.author_ranking(open_library(spark, data_dir))


def library_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table row counts, open loan count and mean book length as a single row."""
    return reports.library_stats(open_library(spark, data_dir))


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = tuple(reports.FIXED_REPORTS),
) -> DataFrame:
    """Write the predefined reports from one consistent library state and return their row counts.

    Each report is a plain Parquet directory named after it. A rerun replaces the whole report set.
    """
    unknown = [name for name in names if name not in reports.FIXED_REPORTS]
    if unknown or not names:
        raise ValueError(
            f"choose reports among {list(reports.FIXED_REPORTS)}, not {unknown}"
        )
    library = open_library(spark, data_dir)
    report_dfs = {name: reports.FIXED_REPORTS[name](library) for name in names}
    reports_dir = resolve_output_dir(spark, output_dir, "reports")
    with new_edition(spark, reports_dir, reports.FIXED_REPORTS) as staging_dir:
        for_each(
            spark,
            report_dfs,
            lambda name: report_dfs[name].write.parquet(f"{staging_dir}/{name}"),
        )
    return union_by_name(
        spark.read.schema(report.schema)
        .parquet(f"{reports_dir}/{name}")
        .agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, report in report_dfs.items()
    )


def refresh_author_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the saved books-per-author report with book deletions and additions."""
    snapshot = ledger.post_author_counts(
        load_library_snapshot(spark, data_dir, output_dir),
        read_requests_by_kind(spark, data_dir, "delete_requests", "book"),
        read_feed(spark, data_dir, "book_requests"),
    )
    return author_counts.report(snapshot.read(ledger.AUTHOR_COUNTS))
