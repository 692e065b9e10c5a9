"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhall.llm.arrays import lengths_to_offsets, segment_sums, value_counts
from lendhall.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from lendhall.llm.samples import collect_texts, sample_labelled_texts
from lendhall.llm.tasks import Columns, map_batches, map_partitions
from lendhall.llm.texts import TextBatch, between

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# N-grams are hashed into a fixed number of features, which bounds the model size for any corpus.
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier.

    ``weights[rows[feature]]`` holds a feature's per-language weights. Most features map to a shared
    row of zeros.
    """

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: TextBatch) -> np.ndarray:
        raw_logits = np.empty((len(texts), len(self.languages)))
        for row_slice, slice_texts in texts.slices():
            vectors = _compute_slice_tf_idf(slice_texts, self.idf)
            raw_logits[row_slice] = vectors._replace(
                columns=self.rows[vectors.columns]
            ).times(self.weights)
        return raw_logits / self.temperature


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 4000,
    max_example_bytes: int = 24 * 2**20,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using rows where both are non-null.

    Document frequencies are computed over all such rows. The weights are fitted on a sample that is
    balanced across languages, with at most ``max_examples`` full texts and ``max_example_bytes`` in
    total. Each text is augmented with a short excerpt so that the model also handles short inputs.
    Every fifth text of each language is held out for calibration. With no training examples, the
    model predicts only ``und``.
    """
    labelled = documents.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    labels = labelled.groupBy("doc_id").agg(F.min("lang").alias("label"))
    examples = sample_labelled_texts(labelled, labels, max_examples, balanced=True)
    table = collect_texts(examples, max_example_bytes).sort_by("label")
    class_names, class_starts, class_ids = np.unique(
        table["label"].to_numpy(), return_index=True, return_inverse=True
    )
    languages = class_names.tolist() or [UNDETERMINED]
    idf = _compute_idf(labelled)
    held_out = (np.arange(len(class_ids)) - class_starts[class_ids]) % 5 == 4

    vectors = _compute_tf_idf(
        _augment_with_excerpts(table["text"].filter(~held_out)), idf
    )
    is_observed = np.bincount(vectors.columns, minlength=NUM_FEATURES) > 0
    compact_vectors = vectors._replace(
        columns=(np.cumsum(is_observed, dtype=np.int32) - 1)[vectors.columns]
    )
    shape = (is_observed.sum(), len(languages))
    weights = optimiser.fit(compact_vectors, np.repeat(class_ids[~held_out], 2), shape)

    is_nonzero = weights.any(axis=1)
    feature_to_row = np.zeros(NUM_FEATURES, np.int32)
    feature_to_row[np.flatnonzero(is_observed)[is_nonzero]] = (
        np.arange(is_nonzero.sum()) + 1
    )
    model = LanguageModel(
        languages, idf, feature_to_row, np.insert(weights[is_nonzero], 0, 0, axis=0)
    )
    held_out_logits = model.logits(
        _augment_with_excerpts(table["text"].filter(held_out))
    )
    return replace(
        model,
        temperature=fit_temperature(held_out_logits, np.repeat(class_ids[held_out], 2)),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full ``text`` in a single scan with no shuffle.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``; other
    columns are ignored. Texts that are null or contain no letters are labelled ``und``, which always
    scores 0. Ties are broken alphabetically by language. Empty input gives empty output.

    Returns:
        ``doc_id``, ``lang_pred`` and ``score``, the calibrated probability of that language.
    """

    def predict(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = TextBatch.of(batch["text"])
        probabilities = softmax(model.logits(texts))
        has_letters = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        top_languages = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        predictions = np.where(has_letters, top_languages, UNDETERMINED)
        yield {
            "doc_id": batch["doc_id"],
            "lang_pred": predictions,
            "score": np.where(
                predictions != UNDETERMINED, probabilities.max(axis=1), 0.0
            ),
        }

    schema = "doc_id bigint, lang_pred string, score double"
    return map_batches(documents.select("doc_id", "text"), predict, schema)


def count_ngrams(texts: TextBatch) -> SparseRows:
    """Count the hashed character n-grams of each text in a single batch slice.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data = texts.lowered().data
    cleaned = np.where(between(data, "a", "z") | (data > 0x7F), data, np.uint8(0x20))
    padded_texts = [
        f" {text.strip().decode(errors='replace').lower()} "
        for text in TextBatch(cleaned, texts.offsets).squeezed()
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    char_prefixes = np.repeat(text_prefixes[:-1], [len(text) for text in padded_texts])

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[shift:]
        ) * 0x9E3779B1
        ngram_prefixes = char_prefixes[: len(hashes)]
        keys.append(
            (ngram_prefixes | (hashes >> (32 - FEATURE_BITS)))[
                ngram_prefixes == char_prefixes[shift:]
            ]
        )
    unique_keys, counts = value_counts(np.concatenate(keys))
    return SparseRows(
        np.searchsorted(unique_keys, text_prefixes),
        np.int32(unique_keys % NUM_FEATURES),
        counts,
    )


def _compute_slice_tf_idf(texts: TextBatch, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    norms = np.sqrt(segment_sums(values**2, counts.offsets, np.float32))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _compute_tf_idf(texts: TextBatch, idf: np.ndarray) -> SparseRows:
    parts = [
        _compute_slice_tf_idf(slice_texts, idf) for _, slice_texts in texts.slices()
    ] or [_compute_slice_tf_idf(texts, idf)]
    row_lengths, columns, values = map(
        np.concatenate, zip(*((np.diff(part.offsets), *part[1:]) for part in parts))
    )
    return SparseRows(lengths_to_offsets(row_lengths), columns, values)


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute smoothed inverse document frequencies.

    An extra feature at index ``NUM_FEATURES`` tracks the total document count.
    """

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[NUM_FEATURES] += len(batch)
            for _, texts in TextBatch.of(batch["text"]).slices():
                np.add.at(counts, count_ngrams(texts).columns, 1)
        yield {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts = map_partitions(
        documents.select("text"), count_doc_frequencies, "feature int, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return np.float32(
        1 + np.log((1 + frequencies[NUM_FEATURES]) / (1 + frequencies[:NUM_FEATURES]))
    )


def _augment_with_excerpts(column: pa.ChunkedArray) -> TextBatch:
    """Return each text followed by a random excerpt of 2 to 16 consecutive words from it."""
    rng, augmented = np.random.default_rng(0), []
    for text in TextBatch.of(column):
        words = text.split()
        excerpt_length = rng.integers(2, 17)
        start = rng.integers(max(len(words) - excerpt_length, 0) + 1)
        augmented += [text, b" ".join(words[start : start + excerpt_length])]
    return TextBatch.of(pa.array(augmented, pa.large_binary()))
