import re
import zlib
from collections import Counter
from statistics import mean

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhall.llm import jobs
from lendhall.llm.boosting import Booster
from lendhall.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_trees,
    compute_text_statistics,
)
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

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def by_brute_force(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.none() | st.text("aé#😀  \n\n\r\xa0", max_size=60), min_size=1, max_size=6
    )
)
@settings(deadline=None, max_examples=300)
def test_statistics_match_brute_force(rows):
    rows = [*rows, "a b a b a", "b a b", *rows]
    stats = compute_text_statistics(make_text_batch(*rows))
    assert list(zip(*(stats[name] for name in BASE_METRIC_COLUMNS))) == list(
        map(by_brute_force, rows)
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] < 0.6)).astype(int)
    model = Booster().fit(features[:3000], labels[:3000], [0, 0, 0])
    assert np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.98


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        np.sin(9 * features[:, 0]) + np.cos(9 * features[:, 1]) + 2 * features[:, 2] - 1
    )
    labels = (signal + features[:, 0] - features[:, 1] > 0).astype(int)

    def probability_deltas(model, feature: int) -> np.ndarray:
        sweeps = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
        sweeps[:, :, feature] = np.linspace(0, 1, 100)
        return np.diff([model.probabilities(sweep) for sweep in sweeps])

    unconstrained, constrained = (
        Booster(depth=4).fit(features, labels, signs) for signs in ([0] * 3, [1, -1, 0])
    )
    assert (
        probability_deltas(unconstrained, 0).min()
        < 0
        < probability_deltas(unconstrained, 1).max()
    )
    assert (
        probability_deltas(constrained, 0).min()
        >= 0
        >= probability_deltas(constrained, 1).max()
    )
    assert (
        probability_deltas(constrained, 0).max()
        > 0
        > probability_deltas(constrained, 1).min()
    )


def test_vectorized_scoring_matches_tree_traversal():
    rng = np.random.default_rng(1)
    features = rng.integers(9, size=(300, 3)).astype(float)
    model = Booster(trees=12).fit(
        features, np.int64(features.sum(axis=1) > 12), [1, 0, 0]
    )
    # Half-integer values fall exactly on the split thresholds.
    rows = rng.integers(18, size=(100, 3)) / 2

    def leaf_value(node: int, row: np.ndarray) -> float:
        while model.left[node] != node:
            goes_left = row[model.feature[node]] <= model.threshold[node]
            node = model.left[node] if goes_left else model.left[node] + 1
        return model.value[node]

    logits = [
        model.bias + sum(leaf_value(root, row) for root in model.roots) for row in rows
    ]
    assert np.allclose(model.probabilities(rows), 1 / (1 + np.exp(-np.array(logits))))


def test_applies_base_rules_and_model_predictions(spark):
    train_rows = [
        (n, make_junk_text(n, 40 + n) if n % 4 == 0 else make_prose(n, 40 + n))
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_trees(
        documents(spark, [*train_rows, train_rows[1]]), make_labels_df(spark, labels)
    )

    repeated_text = " ".join([make_prose(1, 25)] * 2)
    cases = [
        *(
            (1, None, True, False),
            (2, " \n", True, False),
            (3, make_prose(3, 49), True, False),
        ),
        *[(4, make_prose(4, 50), False, True)] * 2,
        *(
            (None, make_prose(5, 300_000), False, True),
            (6, f"{repeated_text} {make_prose(6, 49)}", True, False),
        ),
        *((n, make_junk_text(n, 80), False, False) for n in (300, 301, 302)),
    ]
    result_df = apply_quality_rules(
        documents(spark, [case[:2] for case in cases]), model
    )
    verdicts = collect_tuples(result_df, "doc_id", "base_failed", "kept")
    assert_same_rows(verdicts, [(doc_id, *verdict) for doc_id, _, *verdict in cases])
    at_limit_df = documents(spark, [(1, f"{repeated_text} {make_prose(6, 50)}")])
    assert collect_column(apply_quality_rules(at_limit_df, model), "base_failed") == [
        False
    ]


def test_only_base_rules_apply_without_labels(spark):
    model = fit_quality_trees(documents(spark, []), make_labels_df(spark, []))
    junk_df = documents(spark, [(1, make_junk_text(1, 80))])
    assert collect_column(apply_quality_rules(junk_df, model), "kept") == [True]
    assert apply_quality_rules(documents(spark, []), model).isEmpty()


def test_job_computes_exact_metrics_and_agrees_with_labels(spark):
    data_dir = sample_data_path("sf0.01")
    result_df = jobs.quality_rules(spark, data_dir)
    assert "Exchange" not in executed_plan(result_df)
    rows = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in query_duckdb(data_dir, "SELECT doc_id, text FROM documents"):
        assert tuple(
            rows[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == by_brute_force(text)
    labels = query_duckdb(data_dir, "SELECT doc_id, quality FROM labels")
    assert (
        mean(rows[n].kept == label for n, label in labels if not rows[n].base_failed)
        >= 0.98
    )
    held_out = [(n, label) for n, label in labels if zlib.crc32(b"%d" % n) % 5 == 0]
    assert (
        mean(rows[n].kept == label for n, label in held_out if not rows[n].base_failed)
        >= 0.95
    )
