from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lendhall.llm import jobs, presets
from lendhall.llm.arrays import mix64
from lendhall.llm.mixing import (
    assign_cyclic_weights,
    sample_capped_multinomial,
    measure_sizes,
    permute,
    plan_mix,
)
from tests.llm.support import documents, query_duckdb
from tests.support import (
    assert_same_rows,
    collect_column,
    sample_data_path,
    table,
    collect_tuples,
)

SOURCES = ["hot", "hot", "hot", "", None, "Z", "é", "\uffee", "😀", "hot", "b"]


def make_numbered_text(doc_id: int, num_words: int) -> str:
    return "".join(
        f"{doc_id}:{position}" + " \n\t"[position % 3] for position in range(num_words)
    )


ROWS = [
    (n, make_numbered_text(n, n * 7 % 40), "en", SOURCES[n % 11]) for n in range(150)
]
ROWS += [(200, None, None, "wordless"), (201, make_numbered_text(201, 5000), None, "b")]


def reference_targets(sizes: dict) -> dict:
    """Allocate the word budget by weight, repeatedly capping sources and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_on_target(allocation_df, rows) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    actual = allocation_df.collect()
    expected = [
        (
            doc_id,
            len((text or "").encode().split()),
            sizes[source],
            float(targets[source]),
        )
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def plan_small_block_mix(given, **options):
    sizes_df = measure_sizes(given)
    weights_df = assign_cyclic_weights(sizes_df, (5, 2, 1))
    return plan_mix(
        sizes_df, weights_df, 1.5, block_words=16, shard_blocks=3, **options
    )


@pytest.fixture(scope="module")
def given(spark):
    return documents(spark, [*ROWS, ROWS[3], (None, "no id", "en", "b")])


@pytest.fixture(scope="module")
def mix(given):
    return plan_small_block_mix(given)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    def get_permutation(key: int) -> list[int]:
        return permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()

    assert sorted(get_permutation(7)) == list(range(size))
    assert size < 16 or get_permutation(7) not in (
        get_permutation(8),
        list(range(size)),
    )


def test_sampled_counts_are_multinomial_and_respect_caps():
    rng = np.random.default_rng(0)
    counts = np.array(
        [
            sample_capped_multinomial(rng, 100, np.array([6000, 3000, 1000]))
            for _ in range(2000)
        ]
    )
    assert counts.mean(axis=0) == pytest.approx([60, 30, 10], rel=0.02)
    assert counts.var(axis=0) == pytest.approx([24, 21, 9], rel=0.1)
    assert sample_capped_multinomial(rng, 9, np.array([5, 0, 4])).tolist() == [5, 0, 4]


def test_every_source_meets_its_target(mix):
    assert_on_target(mix.account(), ROWS)


def test_blocks_contain_exactly_the_sampled_words(given, mix):
    blocks = mix.blocks(given).collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert counts_by_doc == Counter(
        dict(collect_tuples(mix.account(), "doc_id", "taken"))
    )
    assert max(word_counts.values()) == 2

    lengths = [len(block.text.split()) for block in blocks]
    positions_by_shard = defaultdict(list)
    assert max(lengths) == 16 and sum(length < 16 for length in lengths) <= 2 * len(
        set(SOURCES)
    )
    for block in blocks:
        positions_by_shard[block.shard].append(block.position)
    assert len(positions_by_shard) > 200
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 4
        for positions in positions_by_shard.values()
    )


def test_mixed_documents_preserve_schema_metadata_and_word_order(given, mix):
    mixed_df = mix.documents(given)
    assert mixed_df.dtypes == given.dtypes
    rows_by_id = {row[0]: row for row in ROWS}
    sampled_counts = Counter()
    for doc_id, text, lang, source in collect_tuples(
        mixed_df, "doc_id", "text", "lang", "source"
    ):
        words = text.split()
        original_text = rows_by_id[doc_id][1]
        assert (lang, source) == rows_by_id[doc_id][2:]
        assert words == list(filter(set(words).__contains__, original_text.split()))
        assert text == original_text or len(words) < len(original_text.split())
        sampled_counts[doc_id] += len(words)
    assert sampled_counts == Counter(
        dict(collect_tuples(mix.account(), "doc_id", "taken"))
    )


def test_mix_depends_on_seed_but_not_partitioning(given, mix, many_partitions):
    pieces = sorted(collect_tuples(mix.pieces))
    assert (
        sorted(collect_tuples(plan_small_block_mix(given.repartition(5)).pieces))
        == pieces
    )
    assert sorted(collect_tuples(plan_small_block_mix(given, seed=1).pieces)) != pieces


def test_skips_sources_with_zero_or_missing_weight_and_caps_the_rest(spark):
    sizes_df = measure_sizes(
        documents(spark, [(n, "a b c", "en", "xyz"[n]) for n in range(3)])
    )
    weights_df = table(spark, "source string, weight double", [("x", 1.0), ("y", 0.0)])
    allocation_df = (
        plan_mix(sizes_df, weights_df, volume=5.0).account().orderBy("doc_id")
    )
    assert collect_column(allocation_df, "taken") == [6, 0, 0]


def test_handles_empty_input_and_blank_text(spark):
    assert presets.plan_weighted_mix(documents(spark, [])).account().isEmpty()
    allocation_df = presets.plan_weighted_mix(documents(spark, [(1, " ")])).account()
    assert collect_tuples(allocation_df) == [(1, 0, 0, 0.0, 0, None)]


def test_job_meets_source_targets(spark):
    data_dir = sample_data_path("sf0.01")
    rows = query_duckdb(data_dir, "SELECT doc_id, text, lang, source FROM documents")
    assert_on_target(jobs.source_mix(spark, data_dir), rows)


def reference_permute_index(index: int, size: int, key: int) -> int:
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    while True:
        (left, right), round_key = divmod(index, 2**half_bits), key
        for _ in range(6):
            round_key = scramble_scalar(round_key + 1)
            left, right = (
                right,
                left ^ scramble_scalar(right + round_key) % 2**half_bits,
            )
        if (index := left * 2**half_bits + right) < size:
            return index


def scramble_scalar(value: int) -> int:
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def test_sampled_blocks_match_reference_permutation(spark):
    rows = [(n, make_numbered_text(n, 5 + n % 9), None, "ab"[n % 2]) for n in range(30)]
    docs_df = documents(spark, rows)
    weights_df = table(spark, "source string, weight double", [("a", 3.0), ("b", 1.0)])
    mix = plan_mix(measure_sizes(docs_df), weights_df, block_words=8, shard_blocks=4)

    expected = []
    source_keys_df = mix.sources.selectExpr(
        "source", "round(target)", "xxhash64('=' || source, 0)"
    )
    for source, remaining, key in source_keys_df.collect():
        words = [
            word
            for _, text, _, doc_source in rows
            if doc_source == source
            for word in text.split()
        ]
        num_full_blocks = len(words) // 8
        for epoch in range(2):
            epoch_key = scramble_scalar(scramble_scalar(key) + epoch)
            for block in [
                *(
                    reference_permute_index(n, num_full_blocks, epoch_key)
                    for n in range(num_full_blocks)
                ),
                num_full_blocks,
            ]:
                expected.append(words[8 * block : 8 * block + min(8, int(remaining))])
                remaining -= len(expected[-1])
    actual = [text.split() for text in collect_column(mix.blocks(docs_df), "text")]
    assert sorted(actual) == sorted(filter(None, expected))
