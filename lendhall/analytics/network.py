"""Analytics on the bipartite graph of readers and the books they borrow."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    when,
)

from lendhall.functions.numbers import null_to_zero
from lendhall.library import Library
from lendhall.plans.edge_blocks import edge_blocks
from lendhall.plans.joins import filter_by_parent_keys, lookup_join, mark, tiled_join
from lendhall.plans.scratch import materialize
from lendhall.plans.sizing import repartition_by_keys

# Target number of candidate book pairs per task, for both pair generation and counting.
PAIRS_PER_TASK = 1_000_000


def _get_distinct_edges(library: Library) -> DataFrame:
    loans = library.borrowings.filter(isnotnull("reader_id") & isnotnull("book_id"))
    return loans.select("reader_id", "book_id").distinct()


def get_valid_edges(library: Library) -> DataFrame:
    """Return the distinct reader-book pairs from loans whose reader and book both exist."""
    loans = filter_by_parent_keys(
        filter_by_parent_keys(library.borrowings, library.keys("books")),
        library.keys("readers"),
    )
    return loans.select("reader_id", "book_id").distinct()


def compute_degrees(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the ``degree`` (edge count) of each node in ``node_col``."""
    return edges.groupBy(node_col).agg(count("*").alias("degree"))


def find_co_borrowed_books(library: Library, min_shared: int = 3) -> DataFrame:
    """Return book pairs with at least ``min_shared`` common readers, and their Jaccard similarity.

    Prefix filtering gives an exact result without a full self-join on high-degree readers. Each
    book's readers are sorted by degree: the top ``min_shared - 1`` form its suffix and the rest its
    prefix. Two books with enough common readers must share one in both prefixes, so only prefix
    readers generate candidate pairs. The suffix readers are then counted with lookups.
    """
    if min_shared < 2:
        raise ValueError(
            "with min_shared below 2, every two books of a reader would be a pair"
        )
    suffix_cols = [f"aside_{i}" for i in range(min_shared - 1)]
    distinct_edges = _get_distinct_edges(library)
    edges = materialize(
        lookup_join(
            distinct_edges,
            compute_degrees(distinct_edges, "reader_id"),
            "reader_id",
            "inner",
        )
    )
    books = materialize(_exclude_high_degree_readers(edges, suffix_cols))

    is_in_prefix = _sorts_before(["degree", "reader_id"], ["bound", suffix_cols[0]])
    prefix_edges = lookup_join(edges, books, "book_id", "inner").filter(is_in_prefix)
    prefix_edges = materialize(prefix_edges.drop("degree", "readers", *suffix_cols[1:]))
    # Order each pair so that the left book's suffix starts earlier in the reader ordering. Any
    # common reader that this join misses is then in the left book's suffix.
    right_edges = prefix_edges.select(
        "reader_id", "bound", suffix_cols[0], "book_id"
    ).toDF("reader_id", "other_bound", "other_aside", "other_id")
    pairs_per_reader = col("degree") / 2 * (col("degree") - 1)
    num_pairs = (
        compute_degrees(prefix_edges, "reader_id")
        .agg(F.sum(pairs_per_reader))
        .first()[0]
        or 0
    )
    num_tasks = math.ceil(num_pairs / PAIRS_PER_TASK)
    prefix_pairs = (
        tiled_join(prefix_edges, right_edges, ["reader_id"], num_tasks, is_saved=True)
        .filter(
            _sorts_before(["bound", suffix_cols[0], "book_id"], right_edges.columns[1:])
        )
        .select("book_id", "other_id", suffix_cols[0])
    )
    # Few pairs repeat within a task, so aggregate only after the shuffle. The lookup of the first
    # suffix reader reuses that shuffle and prunes most candidates.
    join_keys = ["other_id", suffix_cols[0]]
    candidates = (
        repartition_by_keys(prefix_pairs, num_tasks, *join_keys)
        .groupBy(prefix_pairs.columns)
        .count()
        .join(
            edges.select("book_id", "reader_id", lit(1)).toDF(*join_keys, "found"),
            join_keys,
            "left",
        )
        .select(
            "book_id",
            "other_id",
            (col("count") + null_to_zero("found")).alias("shared"),
        )
        .filter(col("shared") > 1)
    )
    candidates = lookup_join(candidates, books, "book_id", "inner")
    for num_checked, reader_col in enumerate(suffix_cols[1:], start=2):
        lookup_edges = edges.select("book_id", "reader_id").toDF("other_id", reader_col)
        candidates = (
            mark(candidates, lookup_edges, "is_shared")
            .withColumn("shared", col("shared") + col("is_shared").cast("int"))
            .filter(col("shared") + (len(suffix_cols) - num_checked) >= min_shared)
            .drop("is_shared")
        )

    reader_counts = books.select("book_id", "readers").toDF("other_id", "other_readers")
    pairs_with_counts = lookup_join(candidates, reader_counts, "other_id", "inner")
    union_size = col("readers") + col("other_readers") - col("shared")
    return pairs_with_counts.select(
        least("book_id", "other_id").alias("book_a"),
        greatest("book_id", "other_id").alias("book_b"),
        col("shared").alias("shared_readers"),
        (col("shared") / union_size).alias("similarity"),
    )


def _exclude_high_degree_readers(edges: DataFrame, suffix_cols: list[str]) -> DataFrame:
    """Return each book's reader count and the highest-degree readers to exclude from its prefix.

    ``suffix_cols`` hold those readers in ascending order, and ``bound`` is the degree of the first.
    Books with an empty prefix are dropped. Spark applies the row number limit in each task before
    the shuffle.
    """
    degree_window = Window.partitionBy("book_id").orderBy(
        desc("degree"), desc("reader_id")
    )
    top_readers = (
        edges.withColumn("place", row_number().over(degree_window))
        .filter(col("place") <= len(suffix_cols))
        .groupBy("book_id")
        .agg(
            F.min("degree").alias("bound"),
            *(
                F.max(when(col("place") == rank, col("reader_id"))).alias(name)
                for rank, name in enumerate(reversed(suffix_cols), start=1)
            ),
        )
    )
    reader_counts = compute_degrees(edges, "book_id").toDF("book_id", "readers")
    return reader_counts.filter(col("readers") > len(suffix_cols)).join(
        top_readers, "book_id"
    )


def _sorts_before(left: list[str], right: list[str]) -> Column:
    """Return whether the ``left`` columns are lexicographically less than the ``right`` columns."""
    is_less = col(left[0]) < col(right[0])
    if len(left) == 1:
        return is_less
    return is_less | (
        (col(left[0]) == col(right[0])) & _sorts_before(left[1:], right[1:])
    )


def compute_book_centrality(
    library: Library, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each borrowed book's reader count and PageRank in the undirected graph.

    Book scores depend only on the previous reader scores and vice versa, so each iteration computes
    only the side that the final book scores depend on. This halves the work.
    """
    with edge_blocks(get_valid_edges(library)) as edges:
        num_nodes = sum(df.count() for df in edges.nodes.values()) or 1
        scores = edges.diffuse(
            "book_id",
            iterations,
            1 / num_nodes,
            lambda sums: (1 - damping) / num_nodes + damping * sums,
        )
        return materialize(scores.withColumnRenamed("degree", "readers"))
