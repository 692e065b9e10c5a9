"""Test that batch jobs produce the same outcomes, tables and last ids as the sequential model."""

from datetime import date

import pytest

from lendhall import open_library
from lendhall.jobs import desk, removals
from lendhall.operators.audits import check_rules
from lendhall.plans import joins, turns
from lendhall.schema import TABLES
from tests.odd_library import generate_edge_case_tables
from tests.one_by_one import SequentialModel, deduplicate_and_sort_requests
from tests.support import (
    assert_same_library,
    assert_same_rows,
    read_data_folder,
    collect_tuples,
    write_data_folder,
)

TODAY = date(2025, 5, 6)


@pytest.fixture(params=[2, 3])
def data_dir(request, tmp_path) -> str:
    return write_data_folder(
        tmp_path / "data", **generate_edge_case_tables(request.param)
    )


@pytest.fixture
def library_dir(tmp_path) -> str:
    return str(tmp_path / "library")


def test_desk_session_matches_sequential_model(spark, data_dir, library_dir):
    tables = read_data_folder(data_dir)
    model = SequentialModel(tables, TODAY)
    expected = model.serve(tables)
    assert len({(feed, status) for feed, _, status, _ in expected}) == 16
    assert_same_rows(desk.desk_session(spark, data_dir, library_dir, TODAY), expected)
    assert_same_library(open_library(spark, library_dir), model)


def test_replay_handles_skewed_book_and_loan_ids_without_broadcast_joins(
    spark, configure, monkeypatch, data_dir, library_dir, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(turns, "MAX_FOLDED_QUEUE", 6)
    monkeypatch.setattr(turns, "BLOCK_SIZE", 25)
    monkeypatch.setattr(joins, "TINY_BYTES", 0)
    tables = read_data_folder(data_dir)
    requests = deduplicate_and_sort_requests(tables["circulation_log"])
    for index, request in enumerate(requests):
        if index % 3 == 0:
            request["borrowing_id"] = requests[index // 40 * 40]["borrowing_id"]
    tables["circulation_log"] = requests + requests[:5] * 9
    data_dir = write_data_folder(tmp_path / "crowded", **tables)
    model = SequentialModel(tables, TODAY)
    expected = [
        row[1:3] for row in model.serve({"circulation_log": tables["circulation_log"]})
    ]
    outcomes_df = desk.replay_circulation(spark, data_dir, library_dir)
    assert_same_rows(outcomes_df.select("seq", "status"), expected)
    assert_same_library(open_library(spark, library_dir), model)


def test_removals_match_sequential_model(spark, data_dir, library_dir):
    tables = read_data_folder(data_dir)
    model = SequentialModel(tables, TODAY)
    requests = deduplicate_and_sort_requests(tables["delete_requests"])
    expected = [
        (request["seq"], request["kind"], *model.remove(request))
        for request in requests
    ]
    assert_same_rows(removals.apply_removals(spark, data_dir, library_dir), expected)
    assert_same_library(open_library(spark, library_dir), model)


def load_sequentially(model: SequentialModel, import_rows: list[dict]) -> list[tuple]:
    load_order = {name: index for index, name in enumerate(TABLES)}
    sorted_rows = sorted(
        deduplicate_and_sort_requests(import_rows),
        key=lambda row: load_order.get(row["table_name"], 0),
    )
    return [(row["seq"], row["table_name"], *model.load(row)) for row in sorted_rows]
