import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from lendhall.llm import jobs
from lendhall.llm.corpus import read_table
from lendhall.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from lendhall.llm.language import count_ngrams, fit_language_model, identify_languages
from tests.llm.support import documents, make_prose, query_duckdb, make_text_batch
from tests.support import (
    assert_same_rows,
    executed_plan,
    sample_data_path,
    collect_tuples,
)

# Syllable vocabularies for three synthetic languages.
WORDS_BY_LANGUAGE = {
    "aa": "ka lo mi ne ru sa te".split(),
    "bb": "ak ol im en ur as ß".split(),
    "cc": "да не ко ли 水 火".split(),
}


def sample(doc_id: int, num_words: int) -> tuple:
    lang = ["aa", "aa", "aa", "bb", "cc"][doc_id % 5]
    return doc_id, make_prose(doc_id, num_words, WORDS_BY_LANGUAGE[lang]), lang


TRAINING_SAMPLES = [*(sample(doc_id, 60) for doc_id in range(300)), sample(1, 60)]
TRAINING_SAMPLES += [
    (400, None, "dd"),
    (401, "no language", None),
    (402, "", "aa"),
    (None, "kalo", "aa"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_SAMPLES), max_examples=150)


def reference_features(text: str) -> Counter:
    words = re.findall("[A-Za-z\x80-\U0010ffff]+", text)
    padded = f" {' '.join(words).lower()} "
    counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for char in padded[start : start + 3]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 14] += 1
    return counts


def reference_softmax(logits: list[float]) -> list[float]:
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def test_predictions_match_reference_tf_idf_and_logits(spark, model):
    train_features = [
        reference_features(text)
        for _, text, lang in TRAINING_SAMPLES
        if None not in (text, lang)
    ]
    doc_freqs = Counter(feature for features in train_features for feature in features)
    texts = ["Ka, AK!", "ok", "да lo im", sample(1003, 9)[1]]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        tf_idf = {
            feature: (1 + math.log(count))
            * (1 + math.log((1 + len(train_features)) / (1 + doc_freqs[feature])))
            for feature, count in reference_features(texts[row.doc_id]).items()
        }
        logits = sum(
            value * model.weights[model.rows[feature]]
            for feature, value in tf_idf.items()
        )
        probs = reference_softmax(
            logits / math.hypot(*tf_idf.values()) / model.temperature
        )
        assert row.lang_pred == model.languages[probs.index(max(probs))]
        assert row.score == pytest.approx(max(probs), rel=1e-4)


def test_ftrl_matches_per_coordinate_update_rule():
    rng, ftrl = np.random.default_rng(1), Ftrl(l1=0.1)
    columns = np.array([rng.choice(9, 3, replace=False) for _ in range(30)])
    values = np.float32(rng.random((30, 3)))
    labels = columns[:, 0] % 3
    z = defaultdict(float)
    grad_sq_sum = defaultdict(float)

    def compute_weight(coord: tuple) -> float:
        thresholded = math.copysign(max(abs(z[coord]) - ftrl.l1, 0), z[coord])
        return -thresholded / (
            (ftrl.beta + math.sqrt(grad_sq_sum[coord])) / ftrl.alpha + ftrl.l2
        )

    shuffle_rng = np.random.default_rng(0)
    for row in np.concatenate(
        [shuffle_rng.permutation(30) for _ in range(ftrl.epochs)]
    ):
        features = dict(zip(columns[row], values[row].tolist()))
        logits = [
            sum(value * compute_weight((c, k)) for c, value in features.items())
            for k in range(3)
        ]
        for k, prob in enumerate(reference_softmax(logits)):
            for c, value in features.items():
                gradient = value * (prob - (k == labels[row]))
                norm_delta = math.sqrt(grad_sq_sum[c, k] + gradient**2) - math.sqrt(
                    grad_sq_sum[c, k]
                )
                z[c, k] += gradient - norm_delta / ftrl.alpha * compute_weight((c, k))
                grad_sq_sum[c, k] += gradient**2
    rows = SparseRows(3 * np.arange(31), columns.ravel(), values.ravel())
    expected = np.array([[compute_weight((c, k)) for k in range(3)] for c in range(9)])
    assert ftrl.fit(rows, labels, (9, 3)) == pytest.approx(expected, abs=1e-4)


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(model, weights=np.ones_like(model.weights))
    [row] = identify_languages(documents(spark, [(1, "да")]), uniform_model).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_ngrams_are_counted_per_text():
    batch_counts = count_ngrams(make_text_batch("Aa, 12 aA", None, "É"))
    # " aa aa " has three spaces, four letters, five n-grams that occur twice, and one "a a".
    assert sorted(batch_counts.values[: batch_counts.offsets[1]]) == [
        1,
        2,
        2,
        2,
        2,
        2,
        3,
        4,
    ]
    single_counts = count_ngrams(make_text_batch("é"))
    assert (
        batch_counts.columns[batch_counts.offsets[2] :].tolist()
        == single_counts.columns.tolist()
    )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    columns = np.stack([labels, 3 + rng.integers(400, size=600)], axis=1).ravel()
    rows = SparseRows(2 * np.arange(601), columns, np.ones(1200, np.float32))
    weights = Ftrl(l1=1.0).fit(rows, labels, (403, 3))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert Ftrl(l1=0.0).fit(rows, labels, (403, 3))[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1.5, (5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [sample(doc_id, 3 + doc_id % 40) for doc_id in range(1000, 1200)]
    predictions = dict(
        collect_tuples(
            identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
        )
    )
    assert model.languages == list(WORDS_BY_LANGUAGE)
    assert mean(predictions[doc_id] == lang for doc_id, _, lang in rows) >= 0.99


def test_handles_edge_case_rows(spark, model):
    mostly_bb = f"{make_prose(1, 300, WORDS_BY_LANGUAGE['aa'])} {make_prose(2, 300_000, WORDS_BY_LANGUAGE['bb'])}"
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ?! 😀 ½", "und"),
        (None, "ДАНЕ КОЛИ", "cc"),
    ]
    cases += [(5, mostly_bb, "bb"), *[(6, "水火", "cc")] * 2]
    actual = identify_languages(
        documents(spark, [case[:2] for case in cases]), model
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(doc_id, lang) for doc_id, _, lang in cases]
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und") for _, lang, score in actual
    )


def test_handles_empty_and_single_language_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [sample(0, 9)])
    assert identify_languages(empty_df, fit_language_model(single_doc_df)).isEmpty()
    assert collect_tuples(
        identify_languages(single_doc_df, fit_language_model(single_doc_df))
    ) == [(0, "aa", 1.0)]
    assert collect_tuples(
        identify_languages(single_doc_df, fit_language_model(empty_df))
    ) == [(0, "und", 0.0)]


def test_job_predicts_held_out_rows_without_label_leakage(spark, tmp_path):
    data_dir = sample_data_path("sf0.01")
    result_df = jobs.languages(spark, data_dir)
    assert "Exchange" not in executed_plan(result_df)
    rows = result_df.collect()
    labels = dict(query_duckdb(data_dir, "SELECT doc_id, lang FROM documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    accuracy = mean(row.lang_pred == labels[row.doc_id] for row in held_out_rows)
    assert accuracy >= 0.99
    assert mean(row.score for row in held_out_rows) == pytest.approx(accuracy, abs=0.02)

    masked_label = when(col("doc_id").isin([row.doc_id for row in held_out_rows]), "xx")
    masked_df = read_table(spark, data_dir, "documents").withColumn(
        "lang", coalesce(masked_label, "lang")
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.languages(spark, str(tmp_path)), map(tuple, rows))
