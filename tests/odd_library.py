"""Generate a small random dataset with as many edge cases and conflicting requests as possible.

All names, emails and phone numbers are made up for the tests.
"""

import random
from datetime import date, datetime, timedelta

LARGE_ID = 2**40

NAME_VARIANTS = [
    "Вёлма Тар",
    "вёлма тар",
    " Вёлма  Тар ",
    "Велма Тар",
    "Вёлма Та",
    "Ве\u0308лма Тар",
]
NAMES = [
    *NAME_VARIANTS,
    "Ёлма Тар",
    "O'Neil",
    "",
    " ",
    "📖",
    "я" * 100,
    "я" * 100 + "  ",
    "я" * 101,
]
NAMES += [None]
TITLES = [
    "Степной ворон",
    "те\nор",
    "теор",
    "те📖ор",
    "100%",
    "100% шум",
    "a_b",
    "a\\b",
    "",
]
TITLES += ["Ёж", "еж", "ы" * 200 + " ", "ы" * 200 + "\t", None]
GENRES = [
    "Вельдания",
    "вельдания",
    "Сага",
    "Сага ",
    "",
    "ж" * 50,
    "ж" * 50 + " ",
    "ж" * 51,
]
EMAILS = [f"r{n}@example.org" for n in range(12)] + [
    "R1@example.org",
    " r2@example.org ",
    "",
]
EMAILS += ["e" * 100, "e" * 100 + " ", "e" * 101, None, None]
PHONES = ["+1 (555) 01", "155501", "155502", "+9990000000000", "", "n/a", "5" * 21] + [
    None
] * 3
ISBNS = ["1", "2", "3", "", "9" * 20, "9" * 20 + " ", "9" * 21] + [None] * 12
SEARCH_TERMS = [
    "",
    "%",
    "_",
    "___",
    "\\",
    "\\\\",
    "\\_",
    "100\\",
    "100\\%",
    "\\b",
    "a_b",
    "те_%ор",
    "ВЁЛ",
]
SEARCH_TERMS += [
    "ёлма т",
    "тар ",
    "'",
    "📖",
    "е📖",
    "яя",
    "ыыыыы",
    "Сага",
    "Вельдания",
    "о%о%о",
    None,
]
DATE_STRINGS = ["2024-02-29", "2020-01-05", "2021-07-09"]
DATE_STRINGS += ["2023-02-29", "2024-1-5", "2024-01-05\n", "", None]
SCRIPT_COLUMNS = {
    "authors": ["name", "birth_year", "country"],
    "genres": ["name"],
    "books": ["title", "author_id", "genre_id", "year_published", "pages", "isbn"],
    "readers": ["full_name", "email", "phone", "registration_date"],
    "borrowings": ["book_id", "reader_id", "borrow_date", "return_date", "returned"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all tables and feeds. Some foreign keys are orphaned, including next-issued ids."""
    rng = random.Random(seed)
    choice = rng.choice
    author_ids = [-3, 1, 2, 4, 5, 7, 8, 9, 11, 12, 13, 15, 16, 20]
    genre_ids = [1, 2, 3, 5, 6, 7]
    book_ids = [*range(1, 40), LARGE_ID]
    reader_ids = list(range(1, 32, 2))
    loan_ids = [*range(1, 240), LARGE_ID]

    def random_fk(ids: list[int]) -> int | None:
        return choice([*ids, *ids, ids[0], ids[0], ids[-1] + 1, ids[-1] + 2, 999, None])

    def random_date() -> date | None:
        start = choice([date(2023, 11, 28), date(2024, 5, 28), date(2024, 10, 29)])
        return None if rng.random() < 0.08 else start + timedelta(rng.randrange(7))

    def random_timestamp() -> datetime | None:
        # The second date has a daylight-saving gap in the tests' time zone.
        start = choice(
            [datetime(2025, 2, 7), datetime(2025, 3, 9), datetime(2025, 4, 8)]
        )
        timestamp = start + timedelta(
            minutes=15 * rng.randrange(16), microseconds=choice([0, 0, 1])
        )
        return None if rng.random() < 0.05 else timestamp

    def random_year() -> int | None:
        return choice([-5, 0, 1990, 1990, 2001, None])

    def random_page_count() -> int | None:
        return choice([-1, 0, 90, 301, 2**31 - 1, None])

    def make_author() -> tuple:
        return (
            choice(NAMES),
            choice([1950, None]),
            choice(["Ундия", "Ундия", "", None, "с" * 51]),
        )

    def make_book() -> tuple:
        return (
            choice(TITLES),
            random_fk(author_ids),
            random_fk(genre_ids),
            random_year(),
            random_page_count(),
            choice(ISBNS),
        )

    def make_contact() -> tuple:
        return choice(NAMES), choice(EMAILS), choice(PHONES)

    def make_loan() -> tuple:
        return (
            random_fk(book_ids),
            random_fk(reader_ids),
            random_date(),
            random_date(),
            choice([True] * 8 + [False, None]),
        )

    def make_feed(count: int, make_request) -> list[tuple]:
        """Return shuffled requests with duplicates. A narrow seq range causes ties across feeds."""
        seqs = [-(2**63), *sorted(rng.sample(range(-50, 700), count - 2)), 2**63 - 2]
        rows = [(seq, *make_request()) for seq in seqs]
        rows += rng.choices(rows, k=count // 6)
        return rng.sample(rows, len(rows))

    loans = [(loan_id, *make_loan()) for loan_id in loan_ids]
    open_loan_ids = [row[0] for row in loans if row[5] is False]
    proposed_ids = [LARGE_ID + 1]

    def make_circulation_request() -> tuple:
        kind = choice(["checkout"] * 8 + ["return"] * 10 + ["RETURN", None])
        if kind == "checkout":
            proposed_ids.append(proposed_ids[-1] + 1)
            loan_id = choice(
                [proposed_ids[-1]] * 8 + [choice(proposed_ids), choice(loan_ids), None]
            )
        else:
            recent_ids = [
                *proposed_ids[-4:] * 2,
                proposed_ids[-1] + 1,
                choice(proposed_ids),
            ]
            loan_id = choice(
                [*recent_ids, *rng.choices(open_loan_ids, k=3), choice(loan_ids), None]
            )
        return (
            kind,
            loan_id,
            random_fk(book_ids),
            random_fk(reader_ids),
            random_date(),
            random_timestamp(),
        )

    def make_book_request() -> tuple:
        author_name = choice(
            [*NAMES, "Новый", "Вёлма Тарр", "Вёлма Тат", "ёлма Тар", "📗"]
        )
        return (
            choice(TITLES),
            author_name,
            choice([*GENRES, "Ода", None]),
            random_year(),
            random_page_count(),
        )

    def make_delete_request() -> tuple:
        kind = choice(
            ["author", "genre", "reader", "shelf", None] + ["book", "book_loans"] * 2
        )
        return (
            kind,
            random_fk(author_ids),
            random_fk(genre_ids),
            random_fk(book_ids),
            random_fk(reader_ids),
        )

    def make_import_row(seq: int) -> dict:
        table_name = choice([*SCRIPT_COLUMNS] * 4 + ["Books", None])
        values = {
            **dict(zip(SCRIPT_COLUMNS["authors"], make_author())),
            **dict(zip(SCRIPT_COLUMNS["books"], make_book())),
            **dict(zip(SCRIPT_COLUMNS["readers"], make_contact())),
            **dict(zip(SCRIPT_COLUMNS["borrowings"], make_loan())),
            **{
                c: choice(DATE_STRINGS)
                for c in ("registration_date", "borrow_date", "return_date")
            },
        }
        given_columns = [column for column in (*values, None) if rng.random() < 0.8]
        given_columns = choice([given_columns] * 9 + [None])
        return {
            **values,
            "seq": seq,
            "table_name": table_name,
            "given_columns": given_columns,
        }

    searches = [
        (kind, term) for kind in ("author", "title", "genre") for term in SEARCH_TERMS
    ]
    searches += [*rng.choices(searches, k=20), ("isbn", "1"), (None, "")]
    tables = {
        "authors": [(author_id, *make_author()) for author_id in author_ids],
        "genres": list(zip(genre_ids, [GENRES[0], *rng.sample(GENRES[1:], 5)])),
        "books": [(book_id, *make_book()) for book_id in book_ids],
        "readers": [
            (reader_id, *make_contact(), random_date()) for reader_id in reader_ids
        ],
        "borrowings": loans,
        "circulation_log": make_feed(600, make_circulation_request),
        "book_requests": make_feed(60, make_book_request),
        "reader_requests": make_feed(60, make_contact),
        "delete_requests": make_feed(40, make_delete_request),
        "search_requests": [
            (seq, *search)
            for seq, search in zip(rng.sample(range(-50, 700), 200), searches)
        ],
        "import_rows": [make_import_row(seq) for seq in rng.sample(range(5000), 250)],
    }

    def make_later_snapshot(rows: list[tuple]) -> list[tuple]:
        """Give the first row a new id and replace some values with those from other rows."""
        updated_rows = [
            (
                row[0],
                *(choice([row] * 5 + [choice(rows)])[i] for i in range(1, len(row))),
            )
            for row in rows[1:]
        ]
        return [*updated_rows, (LARGE_ID + 7, *rows[0][1:])]

    return tables | {
        f"later_{name}": make_later_snapshot(tables[name]) for name in SCRIPT_COLUMNS
    }
