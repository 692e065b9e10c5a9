"""Document quality filtering on text statistics: two heuristic rules, then gradient-boosted trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendhall.llm.arrays import factorize, lengths_to_offsets, segment_ids, segment_sums
from lendhall.llm.boosting import Booster, Forest
from lendhall.llm.samples import clean_binary_labels, sample_labelled_texts
from lendhall.llm.tasks import Columns, map_batches
from lendhall.llm.texts import TextBatch, between, is_space

# Characters counted in ``n_symbols``.
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
# The constraint on the quality score is -1 for decreasing, 1 for increasing and 0 for none.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_capitals", "word_chars", 0),
    ("n_digits", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def fit_quality_trees(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    booster: Booster = Booster(),
) -> Forest:
    """Train a quality classifier on at most ``max_examples`` labelled documents.

    ``labels`` maps ``doc_id`` to ``label`` (1 good, 0 bad). Other label values are ignored, and
    conflicts resolve to the lower label. With no valid labels, the model accepts every document.
    Only the statistics are collected to the driver, not the text.
    """

    def compute_batch_statistics(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in TextBatch.of(batch["text"]).slices():
            passthrough = {name: batch[name][rows] for name in ("doc_id", "label")}
            yield passthrough | compute_text_statistics(texts)

    examples = sample_labelled_texts(
        documents, clean_binary_labels(labels), max_examples
    )
    table = (
        map_batches(examples, compute_batch_statistics, _build_schema("label bigint"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    return booster.fit(
        features, table["label"].to_numpy(), [constraint for *_, constraint in FEATURES]
    )


def apply_quality_rules(
    documents: DataFrame,
    forest: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Compute statistics and a quality score for each row's full ``text``, in one shuffle-free scan.

    Produces one output row per input row, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored. Null or blank text has no words and fails the base rules. Thresholds
    are inclusive: a value exactly at a threshold passes. Empty input gives an empty result.

    Returns:
        ``doc_id``, the ``STATISTICS``, ``base_failed`` (too few words, or too many repeated
        words), ``kept`` and the model's ``score``.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in TextBatch.of(batch["text"]).slices():
            stats = compute_text_statistics(texts)
            n_words = stats["n_words"]
            scores = forest.probabilities(build_feature_matrix(stats))
            is_repetitive = 100 * stats["n_repeat_words"] > max_repeat_percent * n_words
            base_failed = (n_words < min_words) | is_repetitive
            yield stats | {
                "doc_id": batch["doc_id"][rows],
                "base_failed": base_failed,
                "kept": ~base_failed & (scores >= min_score),
                "score": scores,
            }

    schema = _build_schema("base_failed boolean, kept boolean, score double")
    return map_batches(documents.select("doc_id", "text"), score_batch, schema)


def compute_text_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text, comparing words and lines by exact match.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by a word
    trigram that occurs more than once in the text.
    """
    data, words = texts.data, texts.words()
    non_space = ~is_space(data)
    n_words = np.diff(words.offsets)
    vocab_ids = factorize(
        TextBatch(data[non_space], lengths_to_offsets(words.lengths)).to_arrow()
    )
    text_ids = segment_ids(n_words)
    word_ids = factorize(vocab_ids * len(texts) + text_ids)
    is_first_occurrence = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": n_words,
        "word_chars": texts.count(non_space & ~between(data, "\x80", "\xbf")),
        "n_symbols": texts.count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": segment_sums(
            _mark_repeated_trigrams(word_ids, text_ids), words.offsets
        ),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_distinct_words": segment_sums(is_first_occurrence, words.offsets),
        "n_short_words": segment_sums(words.lengths <= 3, words.offsets),
        "n_capitals": texts.count(between(data, "A", "Z")),
        "n_digits": texts.count(between(data, "0", "9")),
        "n_exclamations": texts.count(data == ord("!")),
    }


def build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    ratios = [
        stats[numerator] / np.maximum(stats[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.stack(ratios, axis=1)


def _mark_repeated_trigrams(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by a repeated trigram. Texts must not share word ids."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _build_schema(extra_fields: str) -> str:
    return ", ".join(
        [*(f"{name} bigint" for name in ("doc_id", *STATISTICS)), extra_fields]
    )
