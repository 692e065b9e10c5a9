import itertools
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lendhall.functions.dates import truncate_to_hour, slot_number, parse_iso_date
from lendhall.functions.numbers import rounded_mean
from lendhall.functions.similarity import trigrams
from lendhall.functions.text import normalize_text, too_long
from lendhall.operators.duplicates import suggest_authors
from lendhall.operators.search import answer_searches
from tests.support import assert_same_rows, create_df, create_library, table


def evaluate(spark, expression, schema: str, values: list) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [row[0] for row in table(spark, schema, rows).select(expression).collect()]


def words(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(word) for n in lengths for word in itertools.product(alphabet, repeat=n)
    ]


def test_length_limits_count_code_points_and_ignore_only_trailing_spaces(spark):
    texts = ["яя", "📖📖", "яя   ", " яя", "яя\t", "ёе"]
    expected = [False, False, False, True, True, True]
    assert evaluate(spark, too_long({"t": 2}), "t string", texts) == expected


def test_normalize_text_changes_only_case_and_spaces(spark):
    assert evaluate(spark, normalize_text("t"), "t string", ["  Ё   Б ", "А\t\tБ"]) == [
        "ё б",
        "а\t\tб",
    ]


def test_trigrams_split_on_code_points(spark):
    actual = evaluate(spark, trigrams(col("t")), "t string", ["📖a\nb", "aaaa", "ab"])
    assert actual == [["📖a\n", "a\nb"], ["aaa"], []]


def test_parse_iso_date_rejects_malformed_and_invalid_dates(spark):
    invalid = ["2023-02-29", "2024-2-9", " 2024-02-09", "2024-02-09\n", "2024-02-09T1"]
    invalid += ["0000-01-01", ""]
    parsed = evaluate(
        spark, parse_iso_date(col("t")), "t string", ["2024-02-29", *invalid]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_time_bucketing_ignores_daylight_saving(spark):
    times = [datetime(2025, 3, 9, hour, 40) for hour in (1, 2, 3)]
    hours = evaluate(spark, truncate_to_hour("t"), "t timestamp_ntz", times)
    assert hours == [time.replace(minute=0) for time in times]
    slots = evaluate(
        spark, slot_number(col("t"), timedelta(hours=1)), "t timestamp_ntz", times
    )
    assert [slot - slots[0] for slot in slots] == [0, 1, 2]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**8), 10**8), st.integers(1, 10**9)), min_size=20
    )
)
@example([(1, 4), (-1, 4), (7317, 12), (4996, 100_000), (10**18 // 20 - 1, 10**18)])
def test_rounded_mean_avoids_double_rounding(spark, cases):
    with localcontext(prec=60):
        expected = [
            (Decimal(t) / n).quantize(Decimal("0.1"), ROUND_HALF_UP) for t, n in cases
        ]
    mean = rounded_mean(col("t"), col("n"))
    assert evaluate(spark, mean, "t bigint, n bigint", cases) == expected


def test_search_matches_equivalent_regex_for_all_short_terms(spark):
    def like_to_regex(term: str) -> re.Pattern:
        tokens = re.findall(r"\\.|.", f"%{term}%", re.DOTALL)
        wildcards = {"%": ".*", "_": "."}
        return re.compile(
            "".join(wildcards.get(t) or re.escape(t[-1]) for t in tokens), re.DOTALL
        )

    terms = words("я📖%_\\", 4)
    titles = words("я📖%\\\n", 3) + words("я📖", 6)
    library = create_library(
        spark, authors=[(1, "А")], books=[(n, t, 1) for n, t in enumerate(titles)]
    )
    searches = create_df(
        spark, "search_requests", [(n, "title", t) for n, t in enumerate(terms)]
    )
    expected = [
        (seq, book_id)
        for seq, pattern in enumerate(map(like_to_regex, terms))
        for book_id, title in enumerate(titles)
        if pattern.fullmatch(title)
    ]
    assert_same_rows(
        answer_searches(library, searches).select("seq", "book_id"), expected
    )


def test_suggest_authors_finds_all_names_within_edit_distance_one(spark):
    alphabet = "aя📖"

    def single_edits(name: str) -> set[str]:
        return {
            name[:pos] + letter + name[pos + num_deleted :]
            for pos in range(len(name) + 1)
            for num_deleted in (0, 1)
            for letter in ("", *alphabet)
        }

    names = words(alphabet, 5)
    stored = names[::4]
    queries = [name for n, name in enumerate(names) if n % 4]
    library = create_library(spark, authors=list(enumerate(stored)))
    requests = create_df(
        spark, "book_requests", [(n, "", name) for n, name in enumerate(queries)]
    )
    expected = [
        (name, len(single_edits(name).intersection(stored))) for name in queries
    ]
    suggestions = suggest_authors(library, requests)
    assert_same_rows(suggestions.select("author_name", "candidates"), expected)
