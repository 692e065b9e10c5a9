"""Point-in-time views of the library between desk requests.

These jobs replay the feeds in ``data_dir`` against the library in ``library_dir`` (by default, the
tables in ``data_dir``) without modifying that library.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendhall import ledger
from lendhall.jobs.common import DEFAULT_RUN_DATE, resolve_output_dir
from lendhall.operators.desk import DESK_FEEDS, DeskSession, desk_session
from lendhall.operators.history import VersionHistory, session_history
from lendhall.operators.inspection import rows_as_text
from lendhall.plans.parallel import for_each
from lendhall.plans.scratch import scratch_scope
from lendhall.schema import TABLES
from lendhall.sources.editions import new_edition, require_complete_edition
from lendhall.sources.filesystem import HadoopPath
from lendhall.sources.snapshots import open_library, save_library
from lendhall.sources.tables import read_feed

# History subdirectory holding the last ids issued before the session and each feed's outcomes.
SESSION = "session"


def _run_desk_session(
    spark: SparkSession, data_dir: str, library_dir: str | None, run_date: date
) -> DeskSession:
    feeds = (read_feed(spark, data_dir, feed) for feed in DESK_FEEDS)
    return desk_session(open_library(spark, library_dir or data_dir), *feeds, run_date)


def _read_history(spark: SparkSession, folder: str) -> VersionHistory:
    return VersionHistory(
        for_each(spark, TABLES, lambda name: spark.read.parquet(f"{folder}/{name}"))
    )


def library_history(
    spark: SparkSession,
    data_dir: str,
    library_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write every version of each row during the desk session and return the versions as text.

    Each table's history is a Parquet directory named after it. The ``session`` directory holds the
    request outcomes and the last ids issued before the session. A rerun overwrites all of these.
    """
    folder = resolve_output_dir(spark, output_dir, "history")
    with scratch_scope(spark), new_edition(
        spark, folder, [*TABLES, SESSION]
    ) as staging_dir:
        session = _run_desk_session(spark, data_dir, library_dir, run_date)
        tables = {
            f"{SESSION}/{feed}": change.outcomes
            for feed, change in session.changes.items()
        }
        tables.update(session_history(session).tables)
        for_each(
            spark,
            tables,
            lambda name: tables[name].write.parquet(f"{staging_dir}/{name}"),
        )
        last_ids_json = json.dumps(session.before.last_ids(*TABLES))
        HadoopPath(spark, f"{staging_dir}/{SESSION}/last_ids.json").create_text(
            last_ids_json
        )
    return _read_history(spark, folder).as_text()


def restore_library(
    spark: SparkSession, history_dir: str, seq: int, library_dir: str | None = None
) -> DataFrame:
    """Restore the library to its state just before ``seq`` and return its rows as text.

    The state is read from a saved history and written as a new snapshot in ``library_dir``, with
    the last issued ids and the journals of the requests processed up to that point. Replaying the
    same feeds then resumes exactly at ``seq``.
    """
    require_complete_edition(spark, history_dir)
    library = _read_history(spark, history_dir).library_before(seq)
    journals = {}
    last_ids_path = HadoopPath(spark, f"{history_dir}/{SESSION}/last_ids.json")
    if last_ids_path.exists():
        # Ids issued before the session must not be reused, even if their rows were deleted.
        initial_ids = json.loads(last_ids_path.read_text())
        restored_ids = library.last_ids(*TABLES)
        library = library.edited(
            {}, {name: max(initial_ids[name], restored_ids[name]) for name in TABLES}
        )
        for feed, journal in ledger.DESK_JOURNALS.items():
            outcomes = spark.read.parquet(f"{history_dir}/{SESSION}/{feed}")
            journals.update(journal.entries(outcomes.filter(col("seq") < seq)))
    folder = resolve_output_dir(spark, library_dir, "library")
    watermarks = {
        journal.table: seq
        for journal in ledger.DESK_JOURNALS.values()
        if journal.table in journals
    }
    snapshot = save_library(library, folder, journals, watermarks)
    return rows_as_text(open_library(spark, folder, snapshot.version))


def desk_session_reports(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Return the summary statistics and the number of listed loans as of each search request."""
    history = session_history(
        _run_desk_session(spark, data_dir, library_dir, DEFAULT_RUN_DATE)
    )
    return history.figures_before(read_feed(spark, data_dir, "search_requests"))
