import math
import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from lendhall.llm import jobs
from lendhall.llm.byte_network import (
    CHUNK_BYTES,
    ECHO,
    ECHO_BYTES,
    OVERLAP_BYTES,
    PADDING,
    NUM_SYMBOLS,
    ByteNetwork,
    NetworkTrainer,
    count_chunks,
    extract_chunks,
)
from lendhall.llm.corpus import read_table
from lendhall.llm.quality_classifier import fit_quality_network, score_quality
from tests.llm.support import (
    documents,
    make_junk_text,
    make_labels_df,
    make_prose,
    query_duckdb,
    make_text_batch,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    executed_plan,
    sample_data_path,
    collect_tuples,
)


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (n, make_junk_text(n, 10 + n) if n % 4 == 0 else make_prose(n, 10 + n))
        for n in range(200)
    ]
    labels = [*((n, int(n % 4 > 0)) for n in range(202)), (0, 1), (1, None), (None, 0)]
    documents_df = documents(spark, [*rows, rows[1], (201, None), (None, "no id")])
    return fit_quality_network(
        documents_df, make_labels_df(spark, labels), trainer=NetworkTrainer(steps=200)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = NetworkTrainer(filters=5, hidden=3).untrained(rng)
    weights = untrained._make(rng.normal(0, 0.4, param.shape) for param in untrained)
    chunks = rng.integers(6, size=(20, 8))
    labels = np.array([0, 1, 1, 0])
    dropout_mask = 2 * rng.integers(2, size=(8, 5))
    loss, gradients = weights.gradients(chunks, labels, dropout_mask)
    for name, param in weights._asdict().items():
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_loss, _ = weights._replace(**{name: param + delta}).gradients(
            chunks, labels, dropout_mask
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(getattr(gradients, name) * delta), rel=1e-3
        )


def test_chunk_count_covers_text_with_overlap():
    lengths = np.arange(2000)
    counts = count_chunks(lengths)
    assert (counts * CHUNK_BYTES - (counts - 1) * OVERLAP_BYTES >= lengths).all()
    assert (counts[: CHUNK_BYTES + 1] == 1).all()


def test_echo_symbol_replaces_bytes_ending_a_repeated_ngram_within_chunk():
    def expected_symbol(text: bytes, position: int) -> int:
        start = position + 1 - ECHO_BYTES
        return (
            ECHO
            if start > 0 and text.find(text[start : position + 1]) < start
            else text[position]
        )

    texts = [b"", b"a" * 16, b"a" * 17, b"ab " * 60, (make_prose(1, 8) * 2).encode()]
    texts += [make_prose(2, 50).encode()] * 2
    chunks = extract_chunks(
        make_text_batch(*texts), np.arange(len(texts)), np.zeros(len(texts), int)
    )
    for text, chunk in zip(texts, chunks.T):
        expected = [
            expected_symbol(text, position) for position in range(len(text))
        ] + [PADDING] * CHUNK_BYTES
        assert chunk.tolist() == expected[:CHUNK_BYTES]


@pytest.mark.parametrize("mark", [0, 1])
def test_learns_repetition_from_few_labels_and_generalizes_to_unseen_words(mark):
    def make_repetitive_text(seed: int) -> str:
        return "".join(f"{word} " * 20 for word in make_prose(seed, 5).split())

    examples = make_text_batch(
        *map(make_repetitive_text, range(6)), *(make_prose(n, 100) for n in range(30))
    )
    model = NetworkTrainer(steps=150).fit(
        examples, np.array([mark] * 6 + [1 - mark] * 30)
    )
    repetitive_scores = model.probabilities(
        make_text_batch(*map(make_repetitive_text, range(100, 200)))
    )
    prose_scores = model.probabilities(
        make_text_batch(*(make_prose(n, 100) for n in range(100, 200)))
    )
    assert (repetitive_scores.round() == mark).all() and (
        prose_scores.round() != mark
    ).all()


def test_separates_unseen_prose_from_junk(network):
    prose_scores = network.probabilities(
        make_text_batch(*(make_prose(n, 60) for n in range(300, 400)))
    )
    junk_scores = network.probabilities(
        make_text_batch(*(make_junk_text(n, 60) for n in range(300, 400)))
    )
    assert prose_scores.min() > 0.7 and junk_scores.max() < 0.3


def test_score_depends_on_entire_text(network):
    prose = make_prose(1, 20_000)
    junk = make_junk_text(2, 100_000)
    assert (
        network.probabilities(make_text_batch(prose + junk, junk + prose)) < 0.3
    ).all()


@pytest.mark.parametrize("length", [4, 159, 160, 161, 304, 305, 1000])
def test_filter_detects_pattern_at_every_offset(length):
    filters = np.zeros((4, NUM_SYMBOLS, 1), np.float32)
    filters[:, ord("#")] = 1
    unit = np.ones(1)
    detector = ByteNetwork(
        filters, -3.5 * unit, 100 * unit[None], 0 * unit, 100 * unit, 95 * unit
    )
    texts = [
        "." * offset + "####" + "." * (length - 4 - offset)
        for offset in range(length - 3)
    ]
    assert detector.probabilities(make_text_batch(*texts)).min() > 0.99
    assert (
        detector.probabilities(make_text_batch("." * length + "###", "#")).max() < 0.01
    )


def reference_score(network: ByteNetwork, data: bytes) -> float:
    num_chunks = max(
        math.ceil((len(data) - OVERLAP_BYTES) / (CHUNK_BYTES - OVERLAP_BYTES)), 1
    )
    total = 0
    for chunk_index in range(num_chunks):
        start = chunk_index * max(len(data) - CHUNK_BYTES, 0) // max(num_chunks - 1, 1)
        chunk = data[start : start + CHUNK_BYTES]
        symbols = [*chunk, *[PADDING] * (CHUNK_BYTES - len(chunk))]
        for end in range(ECHO_BYTES, len(chunk) + 1):
            if chunk[end - ECHO_BYTES : end] in chunk[: end - 1]:
                symbols[end - 1] = ECHO
        activations = [
            sum(
                weights[symbol]
                for weights, symbol in zip(network.filters, symbols[offset:])
            )
            for offset in range(CHUNK_BYTES - len(network.filters) + 1)
        ]
        pooled = [
            max(channel) + bias
            for channel, bias in zip(zip(*activations), network.filter_bias)
        ]
        for weights, bias, output_weight in zip(
            network.hidden.T, network.hidden_bias, network.output
        ):
            total += output_weight * math.tanh(
                bias + sum(a * b for a, b in zip(pooled, weights))
            )
    return 1 / (1 + math.exp(-total / num_chunks - network.output_bias[0]))


def test_scores_match_reference_forward_pass(spark, network):
    texts = [
        "",
        "😀",
        make_junk_text(1, 9),
        make_prose(2, 90) + make_junk_text(3, 30),
        "round and round " * 30,
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)), network).orderBy(
        "doc_id"
    )
    expected = [reference_score(network, text.encode()) for text in texts]
    assert collect_column(scored_df, "score") == pytest.approx(expected)


def test_edge_case_rows_are_scored_independently(spark, network):
    rows = [
        (1, None),
        (2, ""),
        (3, "😀"),
        (None, make_junk_text(4, 50)),
        *[(5, make_prose(5, 300_000))] * 2,
    ]
    scored_df = score_quality(documents(spark, rows), network)
    expected = [
        (doc_id, float(network.probabilities(make_text_batch(text))[0]))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_tuples(scored_df, "doc_id", "score"), expected)
    assert (
        all(0 <= score <= 1 for _, score in expected)
        and expected[0][1] == expected[1][1]
    )
    assert score_quality(documents(spark, []), network).isEmpty()


def test_score_is_one_half_without_labels(spark):
    documents_df = documents(spark, [(1, "any text")])
    untrained = fit_quality_network(documents_df, make_labels_df(spark, []))
    assert collect_column(score_quality(documents_df, untrained), "score") == [0.5]


def test_job_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_data_path("sf0.01")
    result_df = jobs.quality_scores(spark, data_dir)
    assert "Exchange" not in executed_plan(result_df)
    rows = {row.doc_id: row for row in result_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in rows.items()
    )
    labels = query_duckdb(data_dir, "SELECT doc_id, quality FROM labels")
    assert (
        mean(rows[n].predicted == label for n, label in labels if rows[n].held_out)
        >= 0.97
    )

    is_held_out = col("doc_id").isin([n for n, row in rows.items() if row.held_out])
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    documents_df = read_table(spark, data_dir, "documents")
    documents_df.withColumn("source", lit("other")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        jobs.quality_scores(spark, str(tmp_path)), map(tuple, rows.values())
    )
