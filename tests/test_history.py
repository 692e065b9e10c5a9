"""Test generated ids, row versions and point-in-time metrics against the sequential model."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest

from lendhall import open_library, save_library
from lendhall.jobs import analytics, desk, history
from lendhall.schema import TABLES
from tests.odd_library import generate_edge_case_tables
from tests.one_by_one import SequentialModel, deduplicate_and_sort_requests
from tests.support import (
    assert_same_library,
    assert_same_rows,
    documented_columns,
    read_data_folder,
    collect_tuples,
    write_data_folder,
)

TODAY = date(2024, 12, 1)
FEEDS = ("reader_requests", "book_requests", "circulation_log")


def replay_requests_before(tables: dict, seq: int) -> SequentialModel:
    model = SequentialModel(tables, TODAY)
    model.serve({feed: [r for r in tables[feed] if r["seq"] < seq] for feed in FEEDS})
    return model


def as_text(values: tuple) -> str:
    literals = {None: "<null>", True: "true", False: "false"}
    return "|".join(
        literals[v] if v is None or isinstance(v, bool) else str(v) for v in values
    )


def replay_circulation_log(model: SequentialModel, log: list[dict]) -> list[tuple]:
    id_map = {loan: loan for loan in model.tables["borrowings"]} | {None: None}
    outcomes = []
    for request in deduplicate_and_sort_requests(log):
        source_id = request["borrowing_id"]
        is_checkout = request["kind"] == "checkout"
        mapped_id = (
            model.last_ids["borrowings"] + 1 if is_checkout else id_map.get(source_id)
        )
        model.proposed_ids.clear()
        status, loan_id = model.circulate(request | {"borrowing_id": mapped_id})
        if is_checkout:
            id_map.setdefault(source_id, loan_id)
        outcomes.append((request["seq"], status, loan_id))
    return outcomes


@pytest.mark.parametrize(("seed", "cuts"), [(1, []), (2, [200, 400])])
def test_issued_loan_ids_match_sequential_model(spark, tmp_path, seed, cuts):
    tables = read_data_folder(
        write_data_folder(tmp_path / "whole", **generate_edge_case_tables(seed))
    )
    library_dir = str(tmp_path / "library")
    log = tables["circulation_log"]
    for cutoff in [*cuts, 2**63]:
        partial_feed = {
            "circulation_log": [request for request in log if request["seq"] < cutoff]
        }
        data_dir = write_data_folder(tmp_path / str(cutoff), **(tables | partial_feed))
        outcomes = desk.issue_loan_ids(spark, data_dir, library_dir)
    model = SequentialModel(tables, TODAY)
    assert outcomes.dtypes == documented_columns("issue_loan_ids")
    assert_same_rows(outcomes, replay_circulation_log(model, log))
    assert_same_library(open_library(spark, library_dir), model)


def test_history_keeps_all_versions_and_supports_point_in_time_restore(
    spark, odd_dir, tmp_path
):
    tables = read_data_folder(odd_dir)
    model = SequentialModel(tables, TODAY)
    versions_by_key = {}
    for seq in [
        None,
        *sorted({request["seq"] for feed in FEEDS for request in tables[feed]}),
    ]:
        model.serve(
            {feed: [r for r in tables[feed] if r["seq"] == seq] for feed in FEEDS}
        )
        for name in TABLES:
            for row_id, *values in model.rows(name):
                versions = versions_by_key.setdefault((name, row_id), [])
                if not versions or versions[-1][1] != values:
                    versions.append((seq, values))
    expected = [
        (*key, n, seq, to_seq, as_text(values))
        for key, versions in versions_by_key.items()
        for n, ((seq, values), (to_seq, _)) in enumerate(
            pairwise([*versions, (None, None)]), 1
        )
    ]

    history_dir = str(tmp_path / "history")
    restore_dir = str(tmp_path / "restored")
    history.library_history(spark, odd_dir, output_dir=history_dir)
    result = history.library_history(spark, odd_dir, output_dir=history_dir)
    assert result.dtypes == documented_columns("library_history")
    assert_same_rows(result, expected)
    return_seq = sorted(row[3] for row in expected if row[2] == 2)[10]
    for seq in (-(2**63), return_seq, return_seq + 1, 2**63 - 1):
        history.restore_library(spark, history_dir, seq, restore_dir)
        assert_same_library(
            open_library(spark, restore_dir), replay_requests_before(tables, seq)
        )


def test_desk_session_resumes_from_restored_library(spark, odd_dir, tmp_path):
    start_dir, history_dir, restore_dir = (
        str(tmp_path / name) for name in ("start", "history", "restored")
    )
    tables = read_data_folder(odd_dir)
    model = SequentialModel(tables, TODAY)
    # Simulate deletion of the readers with the five highest ids.
    model.last_ids["readers"] += 5
    save_library(open_library(spark, odd_dir).edited({}, model.last_ids), start_dir)
    history.library_history(spark, odd_dir, start_dir, history_dir)

    history.restore_library(spark, history_dir, -(2**63), restore_dir)
    assert_same_library(open_library(spark, restore_dir), model)
    result = history.restore_library(spark, history_dir, 300, restore_dir)
    assert result.dtypes == documented_columns("restore_library")
    assert_same_rows(
        desk.desk_session(spark, odd_dir, restore_dir), model.serve(tables)
    )
    assert_same_library(open_library(spark, restore_dir), model)


def test_demand_is_unmet_only_while_all_copies_are_on_loan(spark, tmp_path):
    def checkout(seq: int, book_id: int, reader_id: int) -> tuple:
        return seq, "checkout", 100 + seq, book_id, reader_id

    data_dir = write_data_folder(
        tmp_path,
        books=[(1, None, None), (2, None, None), (3, "", None), (4, "Б", 1)],
        readers=[(1,), (2,)],
        borrowings=[
            (n, book, 1, None, None, False) for n, book in ((7, 1), (8, 1), (9, 3))
        ],
        circulation_log=[
            *(
                checkout(1, 1, 1),
                checkout(2, 2, 1),
                checkout(3, 1, 1),
                checkout(3, 1, 1),
            ),
            *((4, "return", 7), checkout(5, 2, 1), (6, "return", 8), checkout(7, 2, 2)),
            *(
                checkout(8, 3, 1),
                checkout(9, 3, 2),
                checkout(10, 3, 99),
                checkout(11, 4, 1),
            ),
        ],
    )
    expected = [(None, None, 2, 1, 4, 2, 1), (None, "", 1, 0, 2, 2, 2)]
    assert_same_rows(analytics.unmet_demand(spark, data_dir), expected)


def test_point_in_time_metrics_match_full_recomputation(spark, odd_dir):
    tables, expected = read_data_folder(odd_dir), []
    for seq in (search["seq"] for search in tables["search_requests"]):
        state = replay_requests_before(tables, seq).tables
        open_loans = [
            loan for loan in state["borrowings"].values() if loan["returned"] is False
        ]
        loans_with_book = [
            loan for loan in open_loans if loan["book_id"] in state["books"]
        ]
        listed_loans = [
            loan for loan in loans_with_book if loan["reader_id"] in state["readers"]
        ]
        pages = [
            book["pages"]
            for book in state["books"].values()
            if book["pages"] is not None
        ]
        mean = (Decimal(sum(pages)) / len(pages)).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        row_counts = (
            len(state[name]) for name in ("books", "authors", "readers", "genres")
        )
        expected.append((seq, *row_counts, len(open_loans), len(listed_loans), mean))
    assert_same_rows(history.desk_session_reports(spark, odd_dir), expected)


def test_orphaned_loan_is_listed_after_its_reader_is_inserted(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        books=[(1,)],
        borrowings=[(7, 1, 1, None, None, False), (8, 1, 1, None, None, False)],
        reader_requests=[(20, "А")],
        circulation_log=[(10, "return", 7), (30, "return", 8)],
        search_requests=[(10,), (20,), (21,), (31,)],
    )
    actual = collect_tuples(
        history.desk_session_reports(spark, data_dir), "seq", "borrowed", "listed_loans"
    )
    assert sorted(actual) == [(10, 2, 0), (20, 1, 0), (21, 1, 1), (31, 0, 0)]


@pytest.mark.parametrize("job", [desk.issue_loan_ids, history.library_history])
def test_empty_library_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
