import re
from itertools import combinations

import numpy as np
import pytest

from lendhall.llm import jobs
from lendhall.llm.minhash import CirculantMinHash
from lendhall.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from lendhall.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.support import (
    COLLIDING_WORDS,
    documents,
    edited,
    make_prose,
    query_duckdb,
)
from tests.support import assert_same_rows, sample_data_path

# A universe size of 1 hashes every document into the same LSH bucket.
SINGLE_BUCKET_MINHASH = CirculantMinHash(bands=1, rows=1, universe=1)


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - 4, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    cluster_ids = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged_ids = (cluster_ids[a], cluster_ids[b])
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_numbered_text(start: int, num_words: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + num_words))


def test_edge_cases_match_brute_force(spark):
    long_text = make_prose(1, 100_000)
    texts = [
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE ",
            "É",
            "é",
            "a b c d",
            "a  b\tc d",
            "a b c d e",
        ),
        *(
            "a b",
            "ab",
            "a\xa0b",
            "x " * 5,
            "x " * 500,
            long_text,
            edited(long_text, 1, 50),
            long_text[:300_000],
        ),
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        *(
            make_numbered_text(0, 104),
            make_numbered_text(0, 79),
            make_numbered_text(1000, 104),
            make_numbered_text(1000, 78),
        ),
    ]
    expected = brute_force_near_duplicates(texts)
    assert [row[2] for row in expected[-4:]] == [19, 19, 21, 22]
    rows = [*enumerate(texts), (4, "one"), (None, "one")]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("minhash", [CirculantMinHash(), SINGLE_BUCKET_MINHASH])
def test_skewed_buckets_do_not_miss_matches(spark, many_partitions, minhash):
    base_text = make_prose(1, 200)
    excluded_text = make_prose(2, 200)
    shared_prefix = make_prose(3, 120)
    texts = [
        *(edited(base_text, seed, 4) for seed in range(60)),
        *[base_text] * 30,
        # The original is excluded, so these variants are only sparsely connected.
        *(edited(excluded_text, seed, 3 + seed % 2) for seed in range(60)),
        *(
            f"{shared_prefix} {make_prose(100 + seed, 15 + seed % 40)}"
            for seed in range(80)
        ),
        # A transitive chain whose first and last documents share no shingles.
        *(make_numbered_text(10 * step, 100) for step in range(25)),
    ]
    texts = list(np.random.default_rng(0).permutation(np.array(texts, object)))
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), minhash=minhash
    )
    assert_same_rows(result_df, brute_force_near_duplicates(texts))


@pytest.mark.parametrize("word_bits", [64, 2])
def test_hash_collisions_do_not_affect_results(spark, word_bits):
    word_a, word_b = COLLIDING_WORDS
    texts = [
        word_a,
        word_b,
        f"{word_a} a b c d {word_b} a b c d",
        f"{word_a} a b c d {word_a} a b c d",
    ]
    texts += [edited(make_prose(n % 3, 120), n, 1 + n % 4) for n in range(24)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(word_bits=word_bits)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(texts))


def test_signatures_use_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=8, rows=8, universe=64)
    item_signatures = [
        minhash.signature(np.array([item], np.uint64)) for item in range(64)
    ]
    assert sorted(item_signatures[0]) == list(range(64))
    assert {tuple(signature) for signature in item_signatures} == {
        tuple(np.roll(item_signatures[0], k)) for k in range(64)
    }
    set_signature = minhash.signature(np.array([3, 20, 41], np.uint64))
    assert (
        set_signature
        == np.min(
            [item_signatures[3], item_signatures[20], item_signatures[41]], axis=0
        )
    ).all()


@pytest.mark.parametrize("union", [8, 400, 8000])
def test_signatures_estimate_jaccard_and_similar_sets_share_a_bucket(union):
    minhash = CirculantMinHash()
    rng = np.random.default_rng(union)
    estimates = []
    for _ in range(100):
        items = rng.integers(2**63, size=union).astype(np.uint64)
        left = items[union // 8 :]
        right = items[: -union // 8]
        estimates.append(np.mean(minhash.signature(left) == minhash.signature(right)))
        assert (minhash.buckets(left) == minhash.buckets(right)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_path("sf0.01")
    assert_same_rows(
        jobs.near_duplicates(spark, data_dir),
        query_duckdb(data_dir, NEAR_DUPLICATES_SQL),
    )
