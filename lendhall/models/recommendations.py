"""Recommend books by author affinity, falling back to overall popularity.

Books are ranked in groups: one per author, plus a global group of all books. Within an author
group, a book's score is the reader's affinity for the author times the book's share of that
author's readers. The global ranking is only used to backfill short recommendation lists.

The ranking within a group is the same for all readers. A reader's top k unread books are therefore
among the first k + n of each relevant group, where n is the number of books they have read in that
group. Only those candidates are scored, and the result is still the exact top k.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    when,
)

from lendhall.functions.numbers import null_to_zero
from lendhall.library import Library
from lendhall.models.common import ModelRun
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import (
    filter_by_parent_keys,
    lookup_join,
    mark,
    many_to_many_join,
)
from lendhall.plans.ordering import assign_ids
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize

# Discount the first book read by an author, which is mostly noise; further books count in full.
CHANCE_DISCOUNT = 0.8

# Most readers have read at most this many of the books at the top of the global ranking.
_TOP_READ_BOOKS = 32
_PAIR_KEYS = ["reader_id", "book_id"]


def recommend_books(library: Library, cutoff: date, places: int = 10) -> ModelRun:
    """Recommend up to ``places`` unread books to each reader with loans before ``cutoff``.

    Only those loans are used for training. The report counts the recommendations borrowed on or
    after ``cutoff``, for both the model and a popularity baseline.
    """
    loans = filter_by_parent_keys(library.borrowings, library.keys("readers"))
    train_pairs = (
        loans.filter(col("borrow_date") < lit(cutoff)).select(_PAIR_KEYS).distinct()
    )
    book_authors = library.books.select("book_id", "author_id")
    history = materialize(lookup_join(train_pairs, book_authors, "book_id", "inner"))
    books = history.groupBy("book_id", "author_id").agg(F.count("*").alias("readers"))
    affinities = (
        history.filter(isnotnull("author_id")).groupBy("reader_id", "author_id").count()
    )
    books, affinities = run_concurrently(
        library.spark, lambda: materialize(books), lambda: materialize(affinities)
    )

    author_recs, popular_recs = run_concurrently(
        library.spark,
        lambda: materialize(
            _top_k_per_reader(
                _recommend_by_author(history, books, affinities, places), places
            )
        ),
        lambda: materialize(
            _top_k_per_reader(_recommend_by_popularity(history, books, places), places)
        ),
    )
    model_recs = union_by_name(
        [
            author_recs,
            materialize(_backfill_with_popular(author_recs, popular_recs, places)),
        ]
    )
    model_recs = model_recs.select("reader_id", "place", "book_id", "score")

    test_pairs = (
        loans.filter(col("borrow_date") >= lit(cutoff)).select(_PAIR_KEYS).distinct()
    )
    all_recs = union_by_name(
        df.withColumn("method", lit(method))
        for method, df in (("model", model_recs), ("baseline", popular_recs))
    )
    report = (
        mark(all_recs, test_pairs, "is_hit")
        .groupBy("method")
        .agg(F.count("*").alias("recommendations"), count_if("is_hit").alias("hits"))
    )
    return ModelRun(model_recs, report)


def _rank_books(books: DataFrame, *group_keys: str) -> DataFrame:
    """Add a global zero-based ``position``, ordered by ``group_keys`` then descending readers."""
    order = [*group_keys, desc("readers"), "book_id"]
    return assign_ids(books, "position", lit("books"), {"books": -1}, order)[0]


def _recommend_by_author(
    history: DataFrame, books: DataFrame, affinities: DataFrame, places: int
) -> DataFrame:
    ranked = _rank_books(books.filter(isnotnull("author_id")), "author_id")
    author_stats = ranked.groupBy("author_id").agg(
        F.min("position").alias("start"), F.sum("readers").alias("shelf_readers")
    )
    author_books = lookup_join(ranked, author_stats, "author_id", "inner").select(
        "author_id",
        "book_id",
        (col("position") - col("start")).alias("position"),
        (col("readers") / col("shelf_readers")).alias("share"),
    )
    author_books = materialize(author_books)
    score = (col("count") - CHANCE_DISCOUNT) * col("share")

    # An author with enough books fills a reader's top k alone, so that author's last candidate
    # gives a lower bound on the top-k scores. Lower-scoring books can be pruned before any shuffle.
    last_candidates = author_books.withColumn("count", col("position") + 1 - places)
    reader_bounds = lookup_join(
        affinities, last_candidates, ["author_id", "count"], "inner"
    )
    thresholds = reader_bounds.groupBy("reader_id").agg(F.max(score).alias("floor"))
    candidates = _get_top_candidates(
        lookup_join(affinities, thresholds, "reader_id"),
        author_books,
        ["author_id"],
        places,
    )
    return _exclude_read_books(
        candidates.filter(score >= null_to_zero("floor")), score, history
    )


def _recommend_by_popularity(
    history: DataFrame, books: DataFrame, places: int
) -> DataFrame:
    ranked = _rank_books(books.drop("author_id"))
    # If enough top books are unread to fill the list, other reads need not add to the search depth.
    top_books = ranked.filter(col("position") < places + _TOP_READ_BOOKS).select(
        "book_id"
    )
    top_read_count = count_if("is_leader")
    count = when(top_read_count <= _TOP_READ_BOOKS, top_read_count).otherwise(
        F.count("*")
    )
    flagged = mark(history, materialize(top_books), "is_leader")
    candidates = _get_top_candidates(
        flagged.groupBy("reader_id").agg(count.alias("count")), ranked, [], places
    )
    return _exclude_read_books(candidates, col("readers").cast("double"), history)


def _backfill_with_popular(
    author_recs: DataFrame, popular_recs: DataFrame, places: int
) -> DataFrame:
    """Return popular books to fill the remaining ranks of readers with too few ``author_recs``.

    Backfilled scores are made negative so they rank below all author-based recommendations.
    """
    existing_recs = author_recs.groupBy("reader_id").agg(
        collect_list("book_id").alias("listed")
    )
    existing_ids = coalesce("listed", array().cast("array<bigint>"))
    window = Window.partitionBy("reader_id").orderBy("place")
    return (
        popular_recs.join(existing_recs, "reader_id", "left")
        .filter(
            (size(existing_ids) < places)
            & ~array_contains(existing_ids, col("book_id"))
        )
        .withColumn("place", size(existing_ids) + row_number().over(window))
        .filter(col("place") <= places)
        .select(*_PAIR_KEYS, (-1 / col("score")).alias("score"), "place")
    )


def _exclude_read_books(
    candidates: DataFrame, score: Column, history: DataFrame
) -> DataFrame:
    return candidates.select(*_PAIR_KEYS, score.alias("score")).join(
        history.select(_PAIR_KEYS), _PAIR_KEYS, "left_anti"
    )


def _get_top_candidates(
    read_counts: DataFrame, ranked_books: DataFrame, group_keys: list[str], places: int
) -> DataFrame:
    """Return the top ``places + count`` books for each reader and group.

    Positions are bucketed into tiers of doubling size, which turns the range join into an equi-join.
    Every reader of a popular group matches its first tier, so the join must handle skewed keys.
    """

    def tier(position: Column) -> Column:
        return length(F.bin(shiftright(position, 3)))

    depth = col("count") + places
    reader_tiers = read_counts.withColumn(
        "tier", explode(sequence(lit(1), tier(depth - 1)))
    )
    book_tiers = ranked_books.withColumn("tier", tier(col("position")))
    return many_to_many_join(reader_tiers, book_tiers, [*group_keys, "tier"]).filter(
        col("position") < depth
    )


def _top_k_per_reader(scored: DataFrame, places: int) -> DataFrame:
    """Return each reader's top-scoring books. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("reader_id").orderBy(desc("score"), "book_id")
    ranked = scored.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= places)
