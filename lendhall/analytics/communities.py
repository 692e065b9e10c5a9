"""Community detection on the reader-book graph by maximising bipartite modularity.

Modularity (Barber, "Modularity and community detection in bipartite networks", 2007) is the
fraction of edges within communities minus the fraction expected at random. It down-weights
high-degree readers, who would collapse all communities into one under plain label propagation.

Two phases alternate until convergence. First, every reader and then every book is assigned to its
best community; nodes on the same side are independent, so they are updated in parallel. Second,
every community merges with its highest-gain neighbour, which reduces their number geometrically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from lendhall.analytics.network import get_valid_edges
from lendhall.library import Library
from lendhall.plans.components import connected_components
from lendhall.plans.edge_blocks import EdgeBlocks, edge_blocks
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import assign_ids
from lendhall.plans.scratch import materialize

# Convergence threshold per iteration. Modularity is below 1, so the loop always terminates.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Communities:
    """Community assignments for the reader-book graph.

    Attributes:
        readers: Each reader's id, ``degree`` and ``community``.
        books: Each book's id, ``degree`` and ``community``.
    """

    readers: DataFrame
    books: DataFrame
    modularity: float

    @property
    def members(self) -> DataFrame:
        """One row per reader or book, with its degree in ``links``.

        Each community is identified by its lowest ``reader_id``.
        """
        community_ids = self.readers.groupBy("community").agg(
            F.min("reader_id").alias("community_id")
        )
        nodes = union_by_name(
            df.withColumnRenamed(f"{node_type}_id", "member_id").withColumn(
                "member_type", lit(node_type)
            )
            for node_type, df in (("reader", self.readers), ("book", self.books))
        )
        return lookup_join(nodes, community_ids, "community").select(
            "community_id", "member_type", "member_id", col("degree").alias("links")
        )


def find_communities(library: Library, seed_col: str = "author_id") -> Communities:
    """Detect communities among the existing readers and books that have at least one loan.

    Books with the same value in the id column ``seed_col`` start in the same community, which speeds
    up convergence. They can still be reassigned. Pass ``book_id`` for one initial community per book.
    """
    initial_community = xxhash64(isnull(seed_col), coalesce(seed_col, "book_id")).alias(
        "community"
    )
    with edge_blocks(get_valid_edges(library)) as edges:
        seeds = edges.nodes["book_id"].join(library.books, "book_id")
        return _optimize_modularity(
            edges,
            _renumber_communities(
                materialize(seeds.select("book_id", "degree", initial_community))
            ),
        )


def _renumber_communities(books: DataFrame) -> DataFrame:
    """Map community labels to small integers, preserving order, to reduce data transfer."""
    labels = books.select("community").distinct()
    label_mapping, _ = assign_ids(
        labels, "number", lit("names"), {"names": 0}, ["community"]
    )
    relabelled = lookup_join(books, label_mapping, "community", "inner")
    return materialize(
        relabelled.select("book_id", "degree", col("number").alias("community"))
    )


def _optimize_modularity(edges: EdgeBlocks, books: DataFrame) -> Communities:
    """Reassign nodes and merge communities until convergence, using ``books`` as the seed labels."""
    best, num_edges = None, edges.size or 1
    while True:
        readers = _reassign_nodes(edges, books, num_edges)
        books = _reassign_nodes(edges, readers, num_edges)
        # Each book's gain is its contribution to the modularity.
        modularity = (books.agg(F.sum("gain")).first()[0] or 0.0) / num_edges
        gain = modularity - best.modularity if best else 1.0
        if gain > 0:
            best = Communities(readers, books, modularity)
        if gain < MIN_GAIN:
            break
        merge_mapping = connected_components(
            _find_best_merges(edges, readers, books, num_edges)
        )
        if merge_mapping.isEmpty():
            break
        books = lookup_join(
            books, merge_mapping.toDF("community", "merged"), "community"
        )
        books = books.withColumn("community", coalesce("merged", "community"))
    return best


def _reassign_nodes(
    edges: EdgeBlocks, neighbours: DataFrame, num_edges: int
) -> DataFrame:
    """Assign each node on the opposite side to the adjacent community with the highest ``gain``."""
    volumes = materialize(
        neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
    )
    candidates = lookup_join(neighbours, volumes, "community", "inner")
    assignments = edges.best_labels(
        candidates.select(neighbours.columns[0], "degree", "community", "volume"),
        lambda links, degree, volume: links - degree * (volume / num_edges),
    )
    return assignments.withColumnRenamed("label", "community")


def _find_best_merges(
    edges: EdgeBlocks, readers: DataFrame, books: DataFrame, num_edges: int
) -> DataFrame:
    """Return an edge from each community to the neighbour with the best positive merge gain, if any."""
    community_edges = (
        edges.label_pairs(readers.drop("gain"), books.drop("gain"))
        .filter(col("a") != col("b"))
        .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .agg(F.sum("count").alias("count"))
    )
    degree_dfs = [
        readers.withColumnRenamed("degree", "out"),
        books.withColumnRenamed("degree", "in"),
    ]
    volumes = (
        union_by_name(degree_dfs)
        .fillna(0)
        .groupBy("community")
        .agg(F.sum("out") / num_edges, F.sum("in"))
    )
    volumes = materialize(volumes.toDF("community", "out", "in"))
    for endpoint in ("node", "parent"):
        community_edges = lookup_join(
            community_edges,
            volumes.toDF(endpoint, f"{endpoint}_out", f"{endpoint}_in"),
            endpoint,
            "inner",
        )
    expected_edges = col("node_out") * col("parent_in") + col("parent_out") * col(
        "node_in"
    )
    return (
        community_edges.withColumn("gain", col("count") - expected_edges)
        .filter(col("gain") > 0)
        .withColumn("chooser", explode(array("node", "parent")))
        .groupBy("chooser")
        .agg(F.max(struct("gain", "node", "parent")).alias("choice"))
        .select("choice.node", "choice.parent")
    )
