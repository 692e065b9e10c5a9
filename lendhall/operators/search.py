"""Single and batch catalogue searches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    ceil,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    ilike,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    like,
    lit,
    lower,
    pmod,
    replace,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from lendhall.functions.loans import is_open
from lendhall.functions.patterns import (
    contains_pattern,
    longest_literal,
    matches_like_pattern,
    classify_pattern,
)
from lendhall.functions.requests import is_accepted
from lendhall.library import Library
from lendhall.operators.cataloguing import validate_book_requests
from lendhall.operators.reports import author_names, genre_names
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import (
    fits_broadcast,
    lookup_join,
    mark,
    many_to_many_join,
    tiled_join,
)
from lendhall.plans.ordering import with_running_aggregate
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize

SEARCH_KINDS = ("author", "title", "genre")

# Lengths of the n-grams used as join keys between texts and patterns.
ANCHOR_WIDTHS = (0, 1, 2, 4)
# Number of buckets in the hash filter used when the anchors are too large to broadcast.
ANCHOR_FILTER_SIZE = 2**18
# Approximate limit on the number of searches for the same term that are grouped into one row.
MAX_SEARCHES_PER_ROW = 100

_TERM_KEYS = ["kind", "term"]


def books_by_author(library: Library, text: str) -> DataFrame:
    """Return books whose author's name contains ``text`` (case-insensitive), oldest first."""
    authors = library.authors.filter(ilike("name", contains_pattern(lit(text))))
    return (
        lookup_join(
            library.books, authors.select("author_id"), "author_id", "left_semi"
        )
        .select("book_id", "title", "year_published")
        .orderBy(asc_nulls_last("year_published"), "book_id")
    )


def books_by_title(library: Library, text: str) -> DataFrame:
    """Return books that have a stored author and a title containing ``text`` (case-sensitive)."""
    books = library.books.filter(like("title", contains_pattern(lit(text))))
    books_with_authors = lookup_join(books, author_names(library), "author_id", "inner")
    return books_with_authors.select("title", "author", "year_published")


def books_by_genre(library: Library, name: str) -> DataFrame:
    """Return books that have a stored author and exactly this genre name, sorted by title.

    The sort uses dictionary order: it ignores case and treats ё as е. Sorting by a
    precomputed key is several times faster than using a collation.
    """
    genre = library.genres.filter(col("name") == lit(name)).select("genre_id")
    books = lookup_join(library.books, genre, "genre_id", "left_semi")
    return (
        lookup_join(books, author_names(library), "author_id", "inner")
        .withColumn("filed_under", replace(lower("title"), lit("ё"), lit("е")))
        .orderBy(asc_nulls_last("filed_under"), "title", "book_id")
        .select("book_id", "title", "author", "year_published")
    )


def books_by_genre_id(library: Library, genre_id: int) -> DataFrame:
    """Return the title and year of every copy with the given genre id."""
    books = library.books.filter(col("genre_id") == lit(genre_id))
    return books.select("title", "year_published")


def books_in_genres(library: Library, genre_ids: Iterable[int]) -> DataFrame:
    """Return the distinct titles and years of books in any of the given genres."""
    books = library.books.filter(col("genre_id").isin(list(genre_ids)))
    return books.select("title", "year_published").distinct()


def book_availability(library: Library) -> DataFrame:
    """Return total copies, copies on loan and the next available copy per author and title."""
    on_loan = library.borrowings.filter(is_open()).select("book_id").distinct()
    availability = (
        mark(library.books, on_loan, "is_out")
        .groupBy("author_id", "title")
        .agg(
            count("*").alias("copies"),
            count_if("is_out").alias("copies_out"),
            F.min(when(~col("is_out"), col("book_id"))).alias("next_book_id"),
        )
    )
    return lookup_join(availability, author_names(library), "author_id").select(
        "author_id", "title", "author", "copies", "copies_out", "next_book_id"
    )


def answer_searches(library: Library, searches: DataFrame) -> DataFrame:
    """Return a row per search (``seq``, ``kind``, ``term``) and matching book with a stored author.

    Searches for the same term are matched together, and author and genre terms are matched against
    the name tables rather than each book. The result is far larger than either input, so it is
    exploded last and never shuffled.
    """
    books = library.books.select(
        "book_id", "title", "author_id", "genre_id", "year_published"
    )
    books = lookup_join(books, author_names(library), "author_id", "inner")
    terms = materialize(_group_searches_by_term(searches))

    def match_books_by_name(names: DataFrame, kind: str) -> DataFrame | None:
        name_matches = materialize(
            _match_terms(names, terms, kind).select(f"{kind}_id", "seqs")
        )
        return (
            None
            if name_matches.isEmpty()
            else many_to_many_join(books, name_matches, [f"{kind}_id"])
        )

    matches = run_concurrently(
        library.spark,
        lambda: _match_terms(books, terms, "title"),
        lambda: match_books_by_name(author_names(library), "author"),
        lambda: match_books_by_name(genre_names(library), "genre"),
    )
    seq = explode("seqs").alias("seq")
    return union_by_name(matches).select(
        seq, "book_id", "title", "author", "year_published"
    )


def _group_searches_by_term(searches: DataFrame) -> DataFrame:
    """Collect ``seqs`` per ``kind`` and ``term``, salting frequent terms to keep the arrays small."""
    bucket_counts = searches.groupBy(_TERM_KEYS).agg(
        ceil(count("*") / MAX_SEARCHES_PER_ROW).alias("bundles")
    )
    salt = pmod(xxhash64("seq"), "bundles").alias("bundle")
    joined = lookup_join(searches, bucket_counts, _TERM_KEYS, "inner")
    return (
        joined.groupBy(*_TERM_KEYS, salt)
        .agg(collect_list("seq").alias("seqs"))
        .drop("bundle")
    )


def count_matches_on_arrival(
    library: Library, searches: DataFrame, book_requests: DataFrame
) -> DataFrame:
    """Compute each search's ``match_count`` over stored books and books added before its ``seq``.

    Searches and matching additions are unioned into one timeline per term and counted with a
    running sum, which avoids joining each search to every book that it matches.
    """
    stored_books = lookup_join(
        library.books, library.keys("authors"), "author_id", "left_semi"
    )
    author_counts = library.books.groupBy("author_id").count()
    stored_counts = {
        "author": author_counts.join(author_names(library), "author_id"),
        "title": stored_books.groupBy("title").count(),
        "genre": stored_books.groupBy("genre_id")
        .count()
        .join(genre_names(library), "genre_id"),
    }
    new_books = (
        validate_book_requests(book_requests)
        .filter(is_accepted())
        .withColumnsRenamed({"author_name": "author", "genre_name": "genre"})
        .withColumn("count", lit(1))
    )

    def get_text_counts(kind: str) -> DataFrame:
        return union_by_name(
            [
                stored_counts[kind].select(kind, "count"),
                new_books.select(kind, "count", "seq"),
            ]
        )

    terms = searches.select(_TERM_KEYS).dropna().distinct()
    matches = union_by_name(
        _match_terms(get_text_counts(kind), terms, kind) for kind in SEARCH_KINDS
    )
    match_counts = matches.groupBy("kind", "term", "seq").agg(
        F.sum("count").alias("count")
    )

    # Stored books have a null seq and sort first. A search sorts before a book with the same seq.
    is_valid = isnotnull("kind") & isnotnull("term")
    timeline = union_by_name([match_counts, searches.filter(is_valid)])
    running_totals = with_running_aggregate(
        timeline, "total", F.sum, col("count"), ["kind", "term"], ["seq", "count"]
    )
    results = union_by_name(
        [running_totals.filter(isnull("count")), searches.filter(~is_valid)]
    )
    return results.select("seq", "kind", coalesce("total", lit(0)).alias("match_count"))


def _match_terms(rows: DataFrame, terms: DataFrame, kind: str) -> DataFrame:
    """Join ``rows`` to the ``terms`` of the given kind that match the column named by ``kind``."""
    terms = terms.filter(col("kind") == kind)
    if kind == "genre":
        return rows.join(terms, col("genre") == col("term"))
    normalize = lower if kind == "author" else col
    texts = rows.withColumn("text", normalize(kind)).filter(isnotnull(kind))
    patterns = terms.withColumn("pattern", contains_pattern(normalize("term")))
    return _pattern_join(texts, patterns).select(*rows.columns, *terms.columns)


def _pattern_join(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each ``text`` to every ``pattern`` that it matches, without a cross join.

    A pattern's anchor is a prefix of its longest literal. Texts are split into n-grams of the
    anchor widths and equi-joined to the anchors. Only those candidate pairs are tested against the
    full pattern.
    """
    widths = lit(list(ANCHOR_WIDTHS))
    anchor_width = array_max(
        F.filter(widths, lambda width: width <= char_length("literal"))
    )
    anchored_patterns = (
        patterns.withColumn("literal", longest_literal(col("pattern")))
        .withColumn("shape", classify_pattern(col("pattern")))
        .withColumn("anchor", left("literal", anchor_width))
        .withColumn("key", xxhash64("anchor", char_length("anchor")))
    )
    is_match = matches_like_pattern(
        col("text"), col("pattern"), col("literal"), col("shape")
    )
    if not fits_broadcast(anchored_patterns):
        return _shuffled_candidates(texts, materialize(anchored_patterns)).filter(
            is_match
        )
    is_first_occurrence = instr("text", col("anchor")) == col("start")
    candidates = _extract_ngrams(texts, ANCHOR_WIDTHS).join(
        anchored_patterns.hint("broadcast"), "key"
    )
    return candidates.filter(when(is_first_occurrence, is_match))


def _extract_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each text into n-grams of the given widths, each with a ``start`` and hash ``key``."""
    start_positions = sequence(lit(1), greatest(char_length("text"), lit(1)))
    return (
        texts.withColumn("start", explode(start_positions))
        .withColumn("ahead", substr("text", "start", lit(max(widths))))
        .withColumn("width", explode(lit(list(widths))))
        .filter((col("width") > 0) | (col("start") == 1))
        .withColumn("key", xxhash64(left("ahead", "width"), "width"))
    )


def _shuffled_candidates(texts: DataFrame, anchored_patterns: DataFrame) -> DataFrame:
    """Pair each text with the patterns whose anchor it may contain, without broadcasting them.

    A fixed-size hash filter drops most n-grams that match no anchor. The rest are shuffled as just
    two hashes (text and n-gram), and the full texts are joined back once at the end.
    """
    bucket = pmod("key", lit(ANCHOR_FILTER_SIZE)).cast("int")
    used_buckets, widths = anchored_patterns.agg(
        collect_set(bucket), collect_set(length("anchor"))
    ).first()
    anchor_filter = bytearray(ANCHOR_FILTER_SIZE)
    for index in used_buckets:
        anchor_filter[index] = 1
    hashed_texts = texts.withColumn("text_hash", xxhash64("text"))
    ngrams = (
        _extract_ngrams(hashed_texts, widths or [0])
        .filter(substring(lit(anchor_filter), bucket + 1, 1) == b"\1")
        .select("text_hash", "key")
        .distinct()
    )
    candidates = tiled_join(materialize(ngrams), anchored_patterns, ["key"])
    return lookup_join(hashed_texts, candidates, "text_hash", "inner")
