"""Edge-case tests for nulls, ties and boundaries, with hand-computed expected results.

Whole-stage code generation is enabled to match production. All names and contacts are fictional.
"""

from datetime import date, datetime

import pytest

from lendhall.cli import JOBS
from tests.support import assert_same_rows, write_data_folder

RUN_DATE = date(2024, 12, 1)


def january_date(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def check(spark, configure, tmp_path):
    configure({"spark.sql.codegen.wholeStage": "true"})

    def assert_job_output(job: str, expected: list[tuple], **tables: list) -> None:
        assert_same_rows(
            JOBS[job](spark, write_data_folder(tmp_path, **tables)), expected
        )

    return assert_job_output


def test_genre_names_match_exactly_after_truncation(check):
    names = ["Сага", "сага", "ж" * 50 + "  ", "ж" * 50, "ж" * 51, None, "", "сага"]
    requests = [dict(seq=seq, genre_name=name) for seq, name in enumerate(names)]
    statuses = (
        "existing created created existing too_long not_null created existing".split()
    )
    expected = list(zip(range(8), statuses, [4, 5, 6, 6, None, None, 7, 5]))
    check(
        "resolve_genres",
        expected,
        genres=[(4, "Сага")],
        book_requests=requests + requests[:2],
    )


def test_loans_are_deleted_even_if_book_is_missing(check):
    remaining = [
        (3, 8, 1, january_date(1), None, False),
        (4, None, 1, None, None, None),
    ]
    targets = [("book_loans", 7), ("book_loans", None), ("book", 8)]
    requests = [
        dict(seq=seq, kind=kind, book_id=book)
        for seq, (kind, book) in enumerate(targets)
    ]
    loans = [
        (1, 7, 1, january_date(1), january_date(2), True),
        (2, 7, 1, january_date(3), None, False),
        *remaining,
    ]
    check("delete_book_loans", remaining, borrowings=loans, delete_requests=requests)


def test_delete_genres_nulls_references_only_to_existing_genres(check):
    check(
        "delete_genres",
        [
            (n, "А", 1, genre, None, None, None)
            for n, genre in enumerate([None, 2, 9, None])
        ],
        genres=[(1, "Ода"), (2, "Сага")],
        books=[(n, "А", 1, genre) for n, genre in enumerate([1, 2, 9, None])],
        delete_requests=[
            (n, "genre", None, genre) for n, genre in enumerate([1, 9, None])
        ],
    )


def test_search_counts_only_previously_added_books(check):
    searches = [(10, "title", "ёс"), (11, "title", "ёс"), (12, "title", "ЁС")]
    searches += [(13, "author", "иВ_")]
    searches += [
        (30, "genre", "Ода"),
        (31, "genre", "Од"),
        (32, "title", None),
        (33, "isbn", ""),
    ]
    check(
        "desk_session_answers",
        [
            (seq, kind, count)
            for (seq, kind, _), count in zip(searches, [1, 2, 0, 2, 2, 0, 0, 0])
        ],
        authors=[(1, "Ива")],
        genres=[(1, "Ода")],
        books=[(1, "Пёс", 1, 1), (2, "Утёс", 99, 1)],
        book_requests=[*[(10, "Плёс", "Иван", "Ода")] * 2, (20, None, "Иван", "Ода")],
        search_requests=searches,
    )


def test_availability_counts_copy_with_two_open_loans_once(check):
    states = [(1, False), (1, False), (2, None), (4, False)]
    check(
        "book_availability",
        [(1, "А", "Ива", 3, 1, 2), (None, None, None, 1, 1, None)],
        authors=[(1, "Ива")],
        books=[(1, "А", 1), (2, "А", 1), (3, "А", 1), (4,)],
        borrowings=[
            (n, book, 1, None, None, state) for n, (book, state) in enumerate(states)
        ],
    )


def test_reader_accounts_skip_invalid_durations_and_break_genre_ties_by_lowest_id(
    check,
):
    check(
        "reader_accounts",
        [
            (1, "А", 4, 1, 3, january_date(9), 1.5, 5),
            (2, None, 0, 0, 0, None, None, None),
        ],
        readers=[(1, "А"), (2,)],
        books=[(1, "Б", None, 6), (2, "В", None, 5)],
        borrowings=[
            (1, 1, 1, january_date(1), january_date(4), True),
            (2, 2, 1, january_date(5), january_date(5), True),
            (3, 77, 1, january_date(9), january_date(8), True),
            (4, None, 1, january_date(2), january_date(30), False),
            (5, 1, 9, january_date(1), None, False),
        ],
    )


def test_open_loan_ages_reports_only_loans_older_than_thirty_days(check):
    check(
        "open_loan_ages",
        [(1, "А", None, 2, 31, 2, "В")],
        readers=[(1, "А"), (2, "Г")],
        books=[(1, "Б"), (2, "В")],
        borrowings=[
            (1, 1, 2, date(2024, 11, 1), None, False),
            (3, 1, 1, date(2024, 10, 31), None, False),
            (2, 2, 1, date(2024, 10, 31), RUN_DATE, False),
            (4, 9, 1, january_date(1), None, False),
            (5, 1, 1, january_date(1), None, None),
            (6, 1, 1, None, None, False),
        ],
    )


def test_retention_counts_calendar_months_since_cohort_month(check):
    days = [
        january_date(1),
        january_date(2),
        date(2024, 2, 1),
        date(2023, 12, 31),
        None,
    ]
    loans = [(n, 1, 1, day) for n, day in enumerate(days)]
    check(
        "reader_retention",
        [(january_date(1), 0, 2, 1, 0.5), (january_date(1), 1, 2, 2, 1.0)],
        readers=[
            (1, "А", None, None, january_date(31)),
            (2, "Б", None, None, january_date(1)),
            (3, "В"),
        ],
        borrowings=[*loans, (8, 1, 2, date(2024, 2, 29)), (9, 1, 3, january_date(5))],
    )


def test_top_titles_sum_loans_across_copies_and_keep_ties_at_rank_ten(check):
    loans_by_book = [2] * 9 + [2, 2, 1, 5] + [1] * 9
    titles = [*"АБВГДЕЖЗИ", "К", "Л", "М", None, *"АБВГДЕЖЗИ"]
    loan_book_ids = [
        book for book, count in enumerate(loans_by_book) for _ in range(count)
    ]
    rankings = [*((title, 3, 1) for title in "АБВГДЕЖЗИ"), ("К", 2, 10), ("Л", 2, 10)]
    check(
        "top_titles_by_genre",
        [(1, "Ода", 1, "Ива", *ranking) for ranking in rankings],
        authors=[(1, "Ива")],
        genres=[(1, "Ода")],
        books=[(book, title, 1, 1) for book, title in enumerate(titles)],
        borrowings=list(enumerate(loan_book_ids)),
    )


def test_rollup_distinguishes_null_groups_from_subtotals(check):
    check(
        "circulation_rollup",
        [
            (3, january_date(1), "Ода", "Ундия", 2, 1, 1),
            (2, january_date(1), "Ода", None, 2, 1, 1),
            (1, january_date(1), None, None, 2, 1, 1),
            *((depth, None, None, None, 1, 0, 0) for depth in (1, 2, 3)),
            (0, None, None, None, 3, 1, 1),
        ],
        authors=[(1, "Ива", None, "Ундия")],
        genres=[(1, "Ода")],
        books=[(1, "А", 1, 1)],
        borrowings=[
            (1, 1, 5, january_date(1), None, True),
            (2, 1, 5, january_date(31), None, False),
            (3,),
        ],
    )


def test_loan_is_not_outstanding_on_return_date(check):
    active_genre_rows = [
        (1, january_date(1), 2, 1, 1),
        (1, january_date(2), 0, 0, 1),
        (1, january_date(3), 1, 1, 1),
    ]
    check(
        "daily_loans_out",
        [*active_genre_rows, *((2, january_date(day), 0, 0, 0) for day in (1, 2, 3))],
        genres=[(1, "Ода"), (2, "Сага")],
        books=[(1, "А", None, 1)],
        borrowings=[
            (1, 1, 1, january_date(1), january_date(1), True),
            (2, 1, 1, january_date(1), january_date(3), True),
            (3, 1, 1, january_date(3), january_date(3), False),
            (4, 1, 1, january_date(9), january_date(8), True),
            (5, 1, 1, january_date(9), None, None),
        ],
    )


def test_book_borrowed_on_cutoff_date_is_not_idle(check):
    check(
        "idle_books",
        [(1, "А", 2, date(2023, 11, 30)), (4, None, 0, None)],
        books=[(1, "А"), (2, "Б"), (3, "В"), (4,)],
        borrowings=[
            (1, 1, 1, date(2023, 11, 30), None, True),
            (2, 1, 1, None, None, None),
            (3, 2, 1, date(2023, 12, 1), None, True),
            (4, 3, 1, date(2020, 1, 1), None, False),
        ],
    )


def test_author_counts_reflect_deletes_and_inserts(check):
    names = ["Ива", "Лор", None, "Лор"]
    check(
        "refresh_author_counts",
        [(3, "Ива", 0, 1, 1), (5, "Ива", 1, 0, 1), (6, "Лор", 0, 2, 2)],
        authors=[(5, "Ива"), (3, "Ива")],
        books=[(1, "А", 5), (2, "Б", 5)],
        delete_requests=[
            dict(seq=n, kind="book", book_id=b) for n, b in enumerate([1, 1, 9])
        ],
        book_requests=[(seq, "В", name, "Ода") for seq, name in enumerate(names)],
    )


def test_duplicate_readers_match_transitively_and_ignore_placeholder_contacts(check):
    contacts = [("a@example.org", None), (" A@example.org", "+1 (55)"), ("", "155")]
    contacts += [
        ("", "+9990000000000"),
        (" ", "9990000000000"),
        (None, "n/a"),
        (None, "-"),
    ]
    check(
        "duplicate_reader_groups",
        [*((n, 0, 3) for n in range(3)), *((n, n, 1) for n in range(3, 7))],
        readers=[(n, "А", *contact) for n, contact in enumerate(contacts)],
    )


def test_traffic_counts_late_request_in_its_event_time_hour(check):
    nine_am = datetime(2025, 1, 1, 9)
    ten_am = datetime(2025, 1, 1, 10)
    log = [
        (1, "checkout", 1, 1, 1, None, ten_am),
        (2, "checkout", 2, None, 9, None, ten_am),
        (3, None, 3, 9, 9, None, ten_am),
        (4, "return", 1, None, None, None, None),
        (5, "checkout", 5, 1, 9, None, datetime(2025, 1, 1, 9, 59, 59, 999_999)),
        (6, "return", 1, None, None, None, nine_am),
    ]
    expected = [(nine_am, 2, 1, 1, 0, 1), (ten_am, 3, 2, 0, 1, 0)]
    check(
        "stream_desk_traffic",
        expected,
        books=[(1,)],
        readers=[(1,)],
        circulation_log=log * 2,
    )


def test_return_matches_checkout_within_thirty_days_inclusive(check):
    start = datetime(2025, 1, 1)
    due = datetime(2025, 1, 31)
    late = datetime(2025, 1, 31, 0, 0, 1)
    events = [("return", 1, due), ("checkout", 1, start), ("checkout", 2, start)]
    events += [("return", 2, late), ("checkout", 3, due), ("return", 3, start)]
    events += [("checkout", 4, None)]
    log = [
        dict(seq=n, kind=k, borrowing_id=i, desk_time=t)
        for n, (k, i, t) in enumerate(events)
    ]
    expected = [(1, 1, start, due, "returned"), (2, 2, start, None, "kept")]
    check(
        "stream_loan_pairs",
        [*expected, (4, 3, due, None, "pending")],
        circulation_log=log,
    )


def test_length_check_counts_code_points_and_ignores_trailing_spaces(check):
    check(
        "check_lengths",
        [("authors", "name", "too_long", 2), ("authors", "country", "too_long", 2)]
        + [("books", "isbn", "too_long", 1)],
        authors=[(1, "📖" * 100 + "  "), (2, " " + "я" * 100, None, "с" * 50 + "\t")],
        books=[(1, "А", None, None, None, None, "9" * 20 + "\u0308")],
    )


def test_reports_every_foreign_key_violation(check):
    check(
        "check_foreign_keys",
        [
            ("books", "author_id", "foreign_key", 2),
            ("books", "genre_id", "foreign_key", 2),
        ]
        + [("borrowings", "reader_id", "foreign_key", 7)],
        authors=[(1, None)],
        books=[(1, "А", 1, None), (2, "Б", 9, 9)],
        borrowings=[(7, 2, 1), (8,)],
    )


def test_checkout_on_return_date_is_not_double_lending(check):
    check(
        "check_double_lending",
        [
            (3, 1, january_date(6), False),
            (4, 1, january_date(8), False),
            (6, 2, january_date(1), True),
        ],
        borrowings=[
            (1, 1, 1, january_date(1), january_date(5), True),
            (2, 1, 1, january_date(5), january_date(9), True),
            (3, 1, 1, january_date(6), None, True),
            (4, 1, 1, january_date(8), january_date(30), None),
            (7, 1, 1, january_date(9), None, False),
            (5, 2, 1, january_date(1), january_date(1), False),
            (6, 2, 1, january_date(1), None, False),
        ],
    )


def test_reports_multiple_violations_per_loan(check):
    check(
        "check_loan_states",
        [(2, "unknown_state"), (2, "no_borrow_date"), (4, "closed_without_date")]
        + [
            (3, "open_with_date"),
            (3, "returned_before_borrowed"),
            (3, "before_registration"),
        ],
        readers=[(1, "А", None, None, january_date(5))],
        borrowings=[
            (1, 1, 1, january_date(5), january_date(5), True),
            (2, 1, 1),
            (3, 1, 1, january_date(4), january_date(3), False),
            (4, 1, 9, january_date(1), None, True),
        ],
    )
