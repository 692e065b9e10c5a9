"""Group spelling variants: corpus words at edit distance 1 from each other.

A word with a wildcard at one position is encoded as an edit key of two integers: the node of the
prefix in the trie of all words, and the node of the suffix in the trie of the reversed words. The
wildcard either replaces a letter or is inserted between two. Two words are one edit apart if and
only if they share an edit key, so no string comparison or candidate verification is needed. Based
on Belazzougui, "Faster and Space-Optimal Edit Distance 1 Dictionary" (2009).

A key is shared by at most one word per letter of the alphabet, plus one. Words are joined to
per-key aggregates, which avoids a pairwise self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    translate,
    when,
)

from lendhall.llm.tasks import repartition_small_input, settle, materialize_and_clean_up
from lendhall.llm.tries import build_trie_paths
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import assign_ids

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_AFFIX_COLUMNS = ["prefix", "suffix"]


def extract_word_occurrences(
    documents: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, lowercasing only A to Z.

    Tokenizes the full ``text`` of every row, including duplicate rows, and ignores other columns.
    Null text yields no words.
    """
    lowercased = translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    tokens = regexp_extract_all(lowercased, lit(f"[{letters}]+"), 0)
    texts = repartition_small_input(documents.select("doc_id", "text"))
    return texts.select("doc_id", explode(tokens).alias("word"))


def group_spellings(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Map each likely misspelling to a much more frequent word at edit distance 1.

    Each input row is one occurrence of its ``word``; nulls and other columns are ignored. The
    vocabulary consists of words with at least ``min_length`` code points (there is no upper limit)
    and at least ``min_count`` occurrences. Two words are neighbours if they differ by one inserted,
    deleted or substituted code point. Empty input gives an empty result.

    Returns:
        One row per ``word``: its count ``n``; ``n_near``, its number of neighbours; ``form`` and
        ``form_n``, the most frequent neighbour (ties broken by code point order) and its count, or
        null unless it is at least ``min_ratio`` times as frequent; and ``root``, the word at the
        end of the chain of ``form`` links.
    """
    if min_length < 1 or min_ratio <= 1:
        raise ValueError(
            "words need a letter, and a form must be more frequent than its word"
        )
    long_words = occurrences.select("word").filter(length("word") >= min_length)
    word_counts = (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    return materialize_and_clean_up(
        occurrences.sparkSession,
        lambda: _resolve_variants(settle(word_counts), min_ratio),
    )


def _resolve_variants(word_counts: DataFrame, min_ratio: int) -> DataFrame:
    # Assign ids by descending count, then by word, so the best candidate always has the lowest id.
    words, _ = assign_ids(
        word_counts, "word_id", lit("word"), {"word": 0}, [desc("n"), "word"]
    )
    candidates = words.selectExpr("word_id AS best_id", "word AS form", "n AS form_n")
    joined = lookup_join(
        words.join(_find_neighbours(words), "word_id", "left"), candidates, "best_id"
    )
    has_form = col("form_n") >= min_ratio * col("n")
    form_columns = {
        name: when(has_form, col(name)) for name in ("best_id", "form", "form_n")
    }
    with_forms = settle(joined.withColumns(form_columns).fillna({"n_near": 0}))
    edges = with_forms.filter(isnotnull("form")).selectExpr(
        "word_id", "best_id", "form AS root"
    )
    return with_forms.join(_find_roots(edges), "word_id", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_edit_keys(words: DataFrame) -> DataFrame:
    """Build each word's (``prefix``, ``suffix``) trie node pairs that other words could share.

    ``skips`` is true if the wildcard replaces a letter and false if it is inserted. Deleting any
    letter in a run of identical letters gives the same word, so ``is_deletion`` is set only for
    the first.
    """
    forward_paths = build_trie_paths(words, col("word")).toDF("word_id", "forward")
    backward_paths = build_trie_paths(words, reverse("word")).toDF(
        "word_id", "backward"
    )
    with_paths = words.join(forward_paths, "word_id").join(backward_paths, "word_id")
    position, skipped = col("at"), col("skipped")
    min_position = greatest(length("word") - size("backward"), lit(0))
    max_position = size("forward") - 1
    is_repeated_letter = equal_null(
        get("letters", position), get("letters", position - 1)
    )
    return (
        with_paths.filter(min_position <= max_position)
        .withColumn("letters", split("word", ""))
        .withColumn("at", explode(sequence(min_position, max_position)))
        .withColumn("skipped", explode(lit([0, 1])))
        .select(
            "word_id",
            get("forward", position).alias("prefix"),
            get("backward", size("letters") - position - skipped).alias("suffix"),
            (skipped == 1).alias("skips"),
            ((skipped == 1) & ~is_repeated_letter).alias("is_deletion"),
        )
        .dropna(subset=_AFFIX_COLUMNS)
    )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``n_near`` and ``best_id`` for each ``word_id`` that has neighbours.

    ``best_id`` is the lowest id among the word itself and its neighbours.
    """
    edit_keys = settle(_build_edit_keys(words)).repartition(*_AFFIX_COLUMNS)
    key_stats = edit_keys.groupBy(_AFFIX_COLUMNS).agg(
        count("*").alias("words"),
        count_if("skips").alias("skipping"),
        count_if("is_deletion").alias("longer"),
        F.min("word_id").alias("best_id"),
    )
    n_shorter = when(col("is_deletion"), col("words") - col("skipping")).otherwise(0)
    n_neighbours = when(col("skips"), col("skipping") - 1 + n_shorter).otherwise(
        col("longer")
    )
    joined = edit_keys.join(
        key_stats.filter(col("words") > 1).hint("merge"), _AFFIX_COLUMNS
    )
    return joined.groupBy("word_id").agg(
        F.sum(n_neighbours).alias("n_near"), F.min("best_id").alias("best_id")
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word_id`` to its ``root`` by pointer jumping along ``best_id``.

    The word count at least doubles along each edge, so a few iterations suffice for any corpus.
    """
    while True:
        joined = lookup_join(
            edges, edges.toDF("best_id", "further_id", "further"), "best_id"
        )
        two_hop_edges = settle(joined)
        if two_hop_edges.filter(isnotnull("further_id")).isEmpty():
            return edges.drop("best_id")
        edges = two_hop_edges.select(
            "word_id",
            coalesce("further_id", "best_id").alias("best_id"),
            coalesce("further", "root").alias("root"),
        )
