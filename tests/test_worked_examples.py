"""Check results and row order against hand-computed values for a small library of well-known books."""

from datetime import date
from decimal import Decimal

import pytest

from lendhall import Library
from lendhall.operators import audits, reports, search
from lendhall.operators.cataloguing import add_books, resolve_authors
from lendhall.operators.circulation import replay_circulation
from lendhall.operators.desk import desk_session
from lendhall.operators.duplicates import (
    merge_duplicate_authors,
    merge_duplicate_readers,
)
from lendhall.operators.lending import checkout_books, return_loans
from lendhall.operators.registration import add_readers
from lendhall.operators.removals import apply_removals
from lendhall.operators.screening import append_rows
from lendhall.schema import BORROWINGS
from tests.support import (
    assert_same_rows,
    collect_column_by_seq,
    collect_column,
    create_df,
    create_library,
    collect_tuples,
)

TODAY = date(2024, 12, 1)

AUTHORS = [
    (1, "Лев Толстой", 1828, "Россия"),
    (2, "Фёдор Достоевский", 1821, "Россия"),
    (3, "Антон Чехов", 1860, "Россия"),
    (4, "Джордж Оруэлл", 1903, "Великобритания"),
    (5, "Агата Кристи", 1890, "Великобритания"),
    (6, "Александр Пушкин", 1799, "Россия"),
    (7, "Михаил Булгаков", 1891, "Россия"),
    (8, "Стивен Кинг", 1947, "США"),
    (9, "Дж. Р. Р. Толкин", 1892, "Великобритания"),
    (10, "Артур Конан Дойл", 1859, "Великобритания"),
]
GENRES = [
    "Роман",
    "Детектив",
    "Фантастика",
    "Классика",
    "Драма",
    "Фэнтези",
    "Ужасы",
    "Приключения",
    "Научная литература",
]
BOOKS = [
    (1, "Война и мир", 1, 1, 1867, 1225),
    (2, "Анна Каренина", 1, 1, 1877, 864),
    (3, "Преступление и наказание", 2, 4, 1866, 672),
    (4, "1984", 4, 3, 1949, 328),
    (5, "Убийство в Восточном экспрессе", 5, 2, 1934, 256),
    (6, "Евгений Онегин", 6, 4, 1833, 320),
    (7, "Мастер и Маргарита", 7, 1, 1967, 480),
    (8, "Оно", 8, 7, 1986, 1138),
    (9, "Властелин колец", 9, 6, 1954, 1216),
    (10, "Приключения Шерлока Холмса", 10, 2, 1892, 307),
    (11, "Пиковая дама", 6, 5, 1834, 64),
    (12, "Сияние", 8, 7, 1977, 447),
]
# Reader names and contact details are synthetic test data.
READERS = [
    (n, f"Reader {n}", f"reader{n}@example.org", f"+1555000000{n}") for n in range(1, 7)
]
LOANS = [
    (1, 1, 1, date(2024, 1, 15), date(2024, 2, 15), True),
    (2, 3, 2, date(2024, 3, 1), None, False),
    (3, 2, 3, date(2024, 2, 10), date(2024, 3, 10), True),
    (4, 4, 4, date(2024, 4, 1), None, False),
    (5, 6, 5, date(2024, 5, 15), date(2024, 6, 15), True),
    (6, 7, 6, date(2024, 9, 20), None, False),
    (7, 8, 3, date(2024, 10, 5), None, False),
    (8, 9, 4, date(2024, 11, 1), None, False),
]


@pytest.fixture(scope="module")
def shelf(spark) -> Library:
    tables = {
        "authors": AUTHORS,
        "genres": list(enumerate(GENRES, start=1)),
        "books": BOOKS,
        "readers": READERS,
        "borrowings": LOANS,
    }
    return create_library(spark, **{name: rows[::-1] for name, rows in tables.items()})


def titles(*book_ids: int) -> list[str]:
    return [BOOKS[book_id - 1][1] for book_id in book_ids]


def test_listings_are_sorted_by_id(shelf):
    assert collect_column(reports.book_catalog(shelf), "book_id") == list(range(1, 13))
    assert collect_column(reports.list_readers(shelf), "reader_id") == list(range(1, 7))
    assert collect_column(reports.list_genres(shelf), "name") == GENRES


def test_counts_include_genres_and_authors_without_books(shelf):
    assert collect_column(reports.genre_book_counts(shelf), "book_count") == [
        3,
        2,
        1,
        2,
        1,
        1,
        2,
        0,
        0,
    ]
    assert collect_column(reports.author_book_counts(shelf), "book_count") == [
        2,
        1,
        0,
        1,
        1,
        2,
        1,
        2,
        1,
        1,
    ]


def test_rankings_are_sorted_by_book_count_descending(shelf):
    assert collect_column(reports.author_ranking(shelf), "book_count") == [
        2,
        2,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        0,
    ]
    author_names = collect_column(reports.prolific_authors(shelf), "name")
    assert author_names == ["Александр Пушкин", "Лев Толстой", "Стивен Кинг"]


def test_oldest_books_and_open_loans_are_sorted_chronologically(shelf):
    assert collect_column(reports.oldest_books(shelf), "title") == titles(
        6, 3, 1, 10, 5, 4, 9, 7, 12
    )
    assert collect_column(reports.open_loans(shelf), "borrowing_id") == [2, 4, 6, 7, 8]


def test_library_summary_stats(shelf):
    assert collect_tuples(reports.library_stats(shelf)) == [
        (12, 10, 6, 9, 5, Decimal("609.8"))
    ]


@pytest.mark.parametrize(
    ("text", "book_ids"),
    [
        ("тол", [1, 2, 9]),
        ("КИН", [6, 11, 9, 12, 8]),
        ("Федор", []),
        ("x' OR 'a'='a", []),
    ],
)
def test_author_search_is_case_insensitive_literal_match(shelf, text, book_ids):
    assert collect_column(search.books_by_author(shelf, text), "book_id") == book_ids


def test_title_and_genre_searches_are_case_sensitive(shelf):
    assert sorted(
        collect_column(search.books_by_title(shelf, "Он"), "title")
    ) == titles(6, 8)
    assert search.books_by_title(shelf, "война").isEmpty()
    assert collect_column(search.books_by_genre(shelf, "Роман"), "book_id") == [2, 1, 7]
    assert search.books_by_genre(shelf, "роман").isEmpty()


def test_searches_by_genre_id(shelf):
    assert set(collect_column(search.books_by_genre_id(shelf, 2), "title")) == set(
        titles(5, 10)
    )
    matched_titles = collect_column(search.books_in_genres(shelf, [2, 7, 2]), "title")
    assert sorted(matched_titles) == sorted(titles(5, 8, 10, 12))
    assert search.books_in_genres(shelf, []).isEmpty()


def test_nulls_sort_last_and_titles_alphabetically(spark):
    books = [
        (1, None, 1, 1, 1),
        (2, "Яр", 1, 1, None),
        (3, "ёж", 1, 1, -2),
        (4, "Дом", 1, 1, 0),
    ]
    loans = [
        (1, 1, 1, None, None, False),
        (2, 1, 1, TODAY, TODAY, False),
        (3, 1, 1, TODAY),
    ]
    library = create_library(
        spark,
        authors=[(1, "А")],
        genres=[(1, "Ж")],
        books=books,
        readers=[(1,)],
        borrowings=loans,
    )
    assert collect_column(search.books_by_genre(library, "Ж"), "title") == [
        "Дом",
        "ёж",
        "Яр",
        None,
    ]
    assert collect_column(search.books_by_author(library, ""), "year_published") == [
        -2,
        0,
        1,
        None,
    ]
    assert collect_column(reports.open_loans(library), "borrowing_id") == [2, 1]


def test_valid_library_passes_audits(shelf):
    assert audits.check_rules(shelf).isEmpty()
    assert audits.check_double_lending(shelf).isEmpty()
    assert audits.check_loan_states(shelf).isEmpty()


def test_audits_report_null_and_duplicate_primary_keys(spark):
    library = create_library(
        spark, genres=[(1, "А"), (1, "Б"), (None, "В"), (None, "Г")]
    )
    expected = [
        ("genres", "genre_id", "not_null", None),
        ("genres", "genre_id", "unique", 1),
    ]
    assert_same_rows(audits.check_rules(library), expected * 2)


def test_checkout_validates_book_then_reader_then_availability(spark, shelf):
    book_reader_pairs = [(99, 99), (1, 99), (3, 1), (1, 2), (1, 3)]
    requests_df = create_df(
        spark,
        "circulation_log",
        [(n, None, None, *pair) for n, pair in enumerate(book_reader_pairs)],
    )
    change = checkout_books(shelf, requests_df, TODAY)
    on_loan_status = "already_on_loan"
    expected_statuses = [
        "book_not_found",
        "reader_not_found",
        on_loan_status,
        "ok",
        on_loan_status,
    ]
    assert collect_column_by_seq(change.outcomes, "status") == expected_statuses
    assert_same_rows(change.library.borrowings, [*LOANS, (9, 1, 2, TODAY, None, False)])
    assert "ok" not in collect_column(
        checkout_books(change.library, requests_df).outcomes, "status"
    )


def test_return_closes_only_open_loans(spark, shelf):
    requests_df = create_df(
        spark,
        "circulation_log",
        [(n, None, loan_id) for n, loan_id in enumerate([2, 2, 1, 99])],
    )
    change = return_loans(shelf, requests_df, TODAY)
    assert collect_column_by_seq(change.outcomes, "status") == [
        "ok",
        "not_open",
        "not_open",
        "loan_not_found",
    ]
    expected = [LOANS[0], (2, 3, 2, date(2024, 3, 1), TODAY, True), *LOANS[2:]]
    assert_same_rows(change.library.borrowings, expected)
    rerun_change = return_loans(change.library, requests_df, date(2025, 1, 1))
    assert_same_rows(rerun_change.library.borrowings, expected)


def test_new_author_is_created_once_and_only_for_accepted_books(spark, shelf):
    requests = [
        (1, "Чайка", "Антон Чехов", "Драма"),
        (2, "я" * 201, "Никто", "Ничто"),
        (3, "Первая", "Новый автор", "Новый жанр"),
        (4, "Вторая", "Новый автор", "Новый жанр"),
    ]
    change = add_books(shelf, create_df(spark, "book_requests", requests))
    assert sorted(
        collect_tuples(
            change.outcomes, "seq", "status", "book_id", "author_id", "genre_id"
        )
    ) == [
        (1, "ok", 13, 3, 5),
        (2, "too_long", None, None, None),
        (3, "ok", 14, 11, 10),
        (4, "ok", 15, 11, 10),
    ]
    assert_same_rows(
        change.library.authors, [*AUTHORS, (11, "Новый автор", None, "Неизвестно")]
    )


def test_resolve_authors_is_idempotent(spark, shelf):
    names_df = create_df(
        spark, "genres", [(1, "Новый"), (2, "Стивен Кинг"), (3, "Новый")]
    )
    first_change = resolve_authors(shelf, names_df.toDF("seq", "name"))
    second_change = resolve_authors(first_change.library, names_df.toDF("seq", "name"))
    assert collect_column_by_seq(first_change.outcomes, "status") == [
        "created",
        "existing",
        "existing",
    ]
    assert collect_column_by_seq(second_change.outcomes, "status") == ["existing"] * 3
    assert collect_column_by_seq(second_change.outcomes, "author_id") == [11, 8, 11]


def test_emails_are_unique_but_nullable(spark, shelf):
    emails = [
        "reader1@example.org",
        "new@example.org",
        "new@example.org",
        None,
        None,
        "",
        "",
    ]
    requests_df = create_df(
        spark, "reader_requests", [(n, "Имя", email) for n, email in enumerate(emails)]
    )
    outcomes_df = add_readers(shelf, requests_df, TODAY).outcomes
    assert collect_column_by_seq(outcomes_df, "reader_id") == [
        None,
        7,
        None,
        8,
        9,
        10,
        None,
    ]


def test_defaults_apply_to_omitted_columns_but_not_explicit_nulls(spark, shelf):
    input_df = create_df(spark, "import_rows", [{"seq": 1, "book_id": 1}])
    omitted_column_change = append_rows(
        shelf, BORROWINGS, input_df.select("seq", "book_id"), TODAY
    )
    explicit_null_change = append_rows(
        shelf, BORROWINGS, input_df.select("seq", "book_id", "returned"), TODAY
    )
    assert collect_tuples(omitted_column_change.edits["borrowings"].rows) == [
        (9, 1, None, TODAY, None, False)
    ]
    assert collect_tuples(explicit_null_change.edits["borrowings"].rows) == [
        (9, 1, None, TODAY, None, None)
    ]


def test_book_can_be_checked_out_again_after_return(spark, shelf):
    events = [(1, "checkout", 20, 3, 1), (2, "return", 2)]
    events += [(3, "checkout", 21, 3, 1), (4, "return", 20)]
    change = replay_circulation(shelf, create_df(spark, "circulation_log", events))
    assert collect_column_by_seq(change.outcomes, "status") == [
        "already_on_loan",
        "ok",
        "ok",
        "loan_not_found",
    ]
    assert change.last_ids == {"borrowings": 21}


def test_checkout_succeeds_once_new_reader_and_book_both_exist(spark, shelf):
    session = desk_session(
        shelf,
        create_df(spark, "reader_requests", [(3, "Новый читатель")]),
        create_df(spark, "book_requests", [(2, "Чайка", "Антон Чехов", "Драма")]),
        create_df(
            spark,
            "circulation_log",
            [(n, "checkout", 20 + n, 13, 7) for n in (1, 2, 3)],
        ),
    )
    assert sorted(collect_tuples(session.outcomes)) == [
        ("book_requests", 2, "ok", 13),
        ("circulation_log", 1, "book_not_found", None),
        ("circulation_log", 2, "reader_not_found", None),
        ("circulation_log", 3, "ok", 23),
        ("reader_requests", 3, "ok", 7),
    ]
    assert "Чайка" in collect_column(reports.open_loans(session.library), "title")


def test_deletes_cascade_but_genre_delete_sets_null(spark, shelf):
    requests = [
        (1, "genre", None, 1),
        (2, "author", 1),
        (3, "reader", None, None, None, 4),
    ]
    change = apply_removals(shelf, create_df(spark, "delete_requests", requests))
    assert sorted(collect_tuples(change.outcomes)) == [
        (1, "genre", "ok", 0, 3, 0),
        (2, "author", "ok", 2, 0, 2),
        (3, "reader", "ok", 0, 0, 2),
    ]
    assert sorted(collect_column(change.library.borrowings, "borrowing_id")) == [
        2,
        5,
        6,
        7,
    ]
    assert collect_column(
        change.library.books.filter("genre_id IS NULL"), "book_id"
    ) == [7]
    assert audits.check_foreign_keys(change.library).isEmpty()


def test_deleted_id_is_not_reused(spark, shelf):
    delete_change = apply_removals(
        shelf, create_df(spark, "delete_requests", [(1, "book", None, None, 12)])
    )
    insert_change = add_books(
        delete_change.library, create_df(spark, "book_requests", [(2, "А", "Б", "В")])
    )
    assert collect_column(insert_change.outcomes, "book_id") == [13]


def test_author_deduplication_reassigns_books(spark):
    authors = [
        (1, "Ива  Лор", None, None),
        (2, " ива лор", None, None),
        (3, "Ива Лор", 1900, None),
    ]
    library = create_library(
        spark, authors=authors, books=[(1, "А", 2), (2, "Б", 3), (3, "В", 9)]
    )
    merged_library = merge_duplicate_authors(library).library
    assert sorted(collect_column(merged_library.authors, "author_id")) == [1, 3]
    assert sorted(collect_tuples(merged_library.books, "book_id", "author_id")) == [
        (1, 1),
        (2, 3),
        (3, 9),
    ]
    assert (
        merge_duplicate_authors(merged_library)
        .outcomes.filter("author_id <> kept_id")
        .isEmpty()
    )
