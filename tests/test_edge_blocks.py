"""Test that iterative graph algorithms shuffle few rows and are independent of partitioning."""

import random

import pytest

from lendhall.analytics import communities, network
from tests.support import assert_same_rows, measure_shuffle_writes, collect_tuples
from tests.test_estimates import create_library_from_edges


def make_clustered_edges(size: int, cluster_density: float) -> list[tuple[int, int]]:
    """Generate four book-reader clusters, plus a hub book and a hub reader linked to all four."""
    rng, nodes = random.Random(8), range(size)
    pairs = [(book, reader) for book in nodes for reader in nodes]
    edges = [
        (b, r)
        for b, r in pairs
        if rng.random() < (cluster_density if b % 4 == r % 4 else 0.02)
    ]
    return (
        edges
        + [(book, 2**63 - 1) for book in nodes]
        + [(-(2**63), reader) for reader in nodes]
    )


def use_small_partitions(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr("lendhall.plans.edge_blocks.EDGES_PER_BLOCK", 70)
    monkeypatch.setattr("lendhall.plans.edge_blocks.EDGES_PER_PART", 3)


def test_valid_edges_exclude_orphaned_loans_without_broadcast_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_library = create_library_from_edges(spark, [(1, 1), (2, 2)])
    loans_df = create_library_from_edges(
        spark, [(1, 2), (1, 2), (3, 1), (1, 3), (2, 1)]
    ).borrowings
    loans_df = loans_df.union(loans_df.replace(1, None, ["book_id", "reader_id"]))
    library = base_library.of(
        spark,
        books=base_library.books,
        readers=base_library.readers,
        borrowings=loans_df,
    )
    assert_same_rows(network.get_valid_edges(library), [(2, 1), (1, 2)])


def test_communities_are_independent_of_partitioning(spark, monkeypatch):
    library = create_library_from_edges(spark, make_clustered_edges(40, 0.4))
    baseline = communities.find_communities(library)
    use_small_partitions(monkeypatch)
    partitioned = communities.find_communities(library)
    assert_same_rows(partitioned.members, collect_tuples(baseline.members))
    assert partitioned.modularity == pytest.approx(baseline.modularity)


def test_community_iterations_do_not_reshuffle_edges(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = make_clustered_edges(600, 0.9)
    library = create_library_from_edges(spark, edges)
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: communities.find_communities(library)
    )
    assert 0 < shuffle_records < 9 * len(edges)


@pytest.mark.parametrize("iterations", [0, 11])
def test_centrality_with_high_degree_nodes_across_partitions(
    spark, monkeypatch, iterations
):
    use_small_partitions(monkeypatch)
    edges = make_clustered_edges(40, 0.4)
    adjacency = {}
    for book, reader in edges:
        adjacency.setdefault(("book", book), []).append(("reader", reader))
        adjacency.setdefault(("reader", reader), []).append(("book", book))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    expected = [
        (n[1], len(neighbours), scores[n])
        for n, neighbours in adjacency.items()
        if n[0] == "book"
    ]
    assert_same_rows(
        network.compute_book_centrality(
            create_library_from_edges(spark, edges), iterations
        ),
        expected,
    )


def test_centrality_iterations_do_not_shuffle_a_row_per_node_or_edge(spark):
    library = create_library_from_edges(spark, make_clustered_edges(200, 0.2))
    short_run_records, long_run_records = (
        measure_shuffle_writes(
            spark,
            lambda: network.compute_book_centrality(library, iterations).collect(),
        )[0]
        for iterations in (2, 8)
    )
    assert 0 < long_run_records - short_run_records < 200
