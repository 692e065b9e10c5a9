"""Compare potentially approximate results with exact brute-force results."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from lendhall.analytics.communities import find_communities
from lendhall.analytics.network import compute_book_centrality, find_co_borrowed_books
from lendhall.jobs import analytics, quality
from lendhall.operators.titles import similar_titles
from tests.support import (
    assert_same_rows,
    create_library,
    run_sql,
    sample_data_path,
    collect_tuples,
)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir) -> str:
    return {"sample": sample_data_path("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_active_reader_estimates_are_within_tolerance_for_every_period(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """
        SELECT genre_id, period, count(*), count(DISTINCT reader_id)
        FROM borrowings JOIN books USING (book_id) JOIN genres USING (genre_id),
            unnest([strftime(borrow_date, '%Y-%m'), strftime(borrow_date, '%Y'), 'all']) p(period)
        WHERE borrow_date IS NOT NULL AND reader_id IS NOT NULL
        GROUP BY ALL
        """,
    )
    exact = {row[:3]: row[3] for row in rows}
    estimated = {
        r[:3]: r[3]
        for r in collect_tuples(analytics.approx_active_readers(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_loan_length_quantiles_are_within_rank_error(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """
        SELECT genre_id, list(return_date - borrow_date)
        FROM borrowings JOIN books USING (book_id) JOIN genres USING (genre_id)
        WHERE returned AND return_date >= borrow_date
        GROUP BY ALL
        """,
    )
    lengths = dict(rows)
    estimates = collect_tuples(analytics.approx_loan_lengths(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (g, len(days)) for g, days in lengths.items()
    }
    for genre_id, loan_count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(days <= estimate for days in lengths[genre_id]) / loan_count
                >= probability - 0.005
            )
            assert (
                sum(days < estimate for days in lengths[genre_id]) / loan_count
                < probability + 0.005
            )


def test_busiest_author_counts_are_exact(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """
        SELECT author_id, name, count(*) AS loans
        FROM borrowings JOIN books USING (book_id) JOIN authors USING (author_id)
        GROUP BY author_id, name
        QUALIFY loans * 1000 >= sum(loans) OVER ()
        """,
    )
    assert_same_rows(analytics.approx_busiest_authors(spark, data_dir), expected)


def brute_force_similar_books(books: list[tuple]) -> set[tuple]:
    titles_by_author = defaultdict(dict)
    for book_id, title, author_id in sorted(books):
        normalized = re.sub(" +", " ", (title or "").lower().strip(" "))
        trigrams = {normalized[i : i + 3] for i in range(len(normalized) - 2)}
        if author_id is not None and trigrams:
            titles_by_author[author_id].setdefault(normalized, (book_id, trigrams))
    return {
        (a, b, author_id, len(x & y) / len(x | y))
        for author_id, titles in titles_by_author.items()
        for (a, x), (b, y) in itertools.combinations(titles.values(), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }


def assert_high_recall(actual: list[tuple], expected: set[tuple]) -> None:
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_similar_titles_have_high_recall_and_no_false_positives(spark, data_dir):
    _, books = run_sql(data_dir, "SELECT book_id, title, author_id FROM books")
    actual = collect_tuples(quality.similar_titles(spark, data_dir))
    assert_high_recall(actual, brute_force_similar_books(books))


def test_similar_titles_near_threshold(spark):
    rng = random.Random(4)
    titles = []
    for length in [*range(6, 60), 2600] * 4:
        title = "".join(rng.choices("абвгдежзиклмнопр 📖\n", k=length))
        suffix = "".join(rng.choices("xyzuvw", k=(length - 2) // 4))
        titles += [title, title.upper(), title + suffix]
    books = [(book_id, title, 1) for book_id, title in enumerate(titles)]
    expected = brute_force_similar_books(books)
    assert len(expected) > 150
    assert_high_recall(
        collect_tuples(similar_titles(create_library(spark, books=books))), expected
    )


def test_skewed_bucket_handling_finds_same_pairs_as_plain_buckets(spark, monkeypatch):
    rng = random.Random(7)
    suffixes = [
        "".join(rng.choices("абвгдежзик", k=rng.randrange(1, 9))) for _ in range(150)
    ]
    books = [
        (book_id, f"Полное собрание сочинений: {suffix}", 1)
        for book_id, suffix in enumerate(suffixes)
    ]
    library = create_library(spark, books=books)
    monkeypatch.setattr("lendhall.plans.joins.TILE_ROWS", 5)
    pairs = collect_tuples(similar_titles(library))
    assert_high_recall(pairs, brute_force_similar_books(books))
    monkeypatch.setattr("lendhall.operators.titles.MAX_PLAIN_BUCKET", len(books))
    assert_same_rows(similar_titles(library), pairs)


def create_library_from_edges(spark, edges: list[tuple[int, int]]):
    return create_library(
        spark,
        books=[(book_id,) for book_id in {book_id for book_id, _ in edges}],
        readers=[(reader_id,) for reader_id in {reader_id for _, reader_id in edges}],
        borrowings=[(loan_id, *edge) for loan_id, edge in enumerate(edges)],
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_co_borrowed_counts_include_high_degree_readers(spark, monkeypatch, min_shared):
    monkeypatch.setattr("lendhall.plans.joins.TILE_ROWS", 8)
    rng = random.Random(5)
    borrow_rates = [1, 1, 0.6, 0.6] + [0.12] * 25
    edges = [
        (b, r)
        for r, rate in enumerate(borrow_rates)
        for b in range(50)
        if rng.random() < rate
    ]
    readers_by_book = {book: {r for b, r in edges if b == book} for book in range(50)}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(readers_by_book.items(), 2)
        if len(x & y) >= min_shared
    ]
    assert_same_rows(
        find_co_borrowed_books(create_library_from_edges(spark, edges), min_shared),
        expected,
    )


def test_centrality_after_odd_number_of_iterations(spark):
    scores_df = compute_book_centrality(
        create_library_from_edges(spark, [(1, 1), (2, 1), (2, 2)]), iterations=1
    )
    assert_same_rows(
        scores_df, [(1, 1, 0.0375 + 0.85 * 0.125), (2, 2, 0.0375 + 0.85 * 0.375)]
    )


def test_detects_planted_communities_despite_high_degree_reader(spark):
    rng = random.Random(6)
    nodes = range(160)
    edges = [
        (book, reader)
        for book, reader in itertools.product(nodes, nodes)
        if rng.random() < (0.3 if book % 4 == reader % 4 else 0.01)
    ]
    edges += [(book, 999) for book in nodes]
    result = find_communities(create_library_from_edges(spark, edges))

    community_by_node = {
        (kind, node): c for c, kind, node, _ in collect_tuples(result.members)
    }
    assert len(community_by_node) == 2 * len(nodes) + 1
    largest_groups = Counter(
        (c, node % 4) for (_, node), c in community_by_node.items()
    ).most_common(4)
    assert len({c for (c, _), _ in largest_groups}) == 4
    assert sum(size for _, size in largest_groups) >= 0.97 * len(community_by_node)

    edge_labels = [
        (community_by_node["book", book], community_by_node["reader", reader])
        for book, reader in edges
    ]
    book_degrees, reader_degrees = (Counter(side) for side in zip(*edge_labels))
    expected_internal_edges = sum(
        book_degrees[c] * reader_degrees[c] for c in book_degrees
    ) / len(edge_labels)
    assert result.modularity == pytest.approx(
        (sum(a == b for a, b in edge_labels) - expected_internal_edges)
        / len(edge_labels)
    )


def test_every_borrower_and_borrowed_book_has_one_community(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """
        WITH edges AS (
            SELECT DISTINCT book_id, reader_id
            FROM borrowings JOIN books USING (book_id) JOIN readers USING (reader_id)
        )
        SELECT 'book', book_id, count(*) FROM edges GROUP BY ALL
        UNION ALL SELECT 'reader', reader_id, count(*) FROM edges GROUP BY ALL
        """,
    )
    members = collect_tuples(analytics.reading_communities(spark, data_dir))
    assert_same_rows([row[1:] for row in members], expected)
    assert None not in {row[0] for row in members}
