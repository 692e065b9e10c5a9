import math
import os
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from lendhall.llm import bm25, jobs, word_cache
from lendhall.llm.bm25 import BagsOfWords, CorpusStatistics, InvertedIndex
from lendhall.llm.neighbours import ShardPool
from lendhall.llm.packing import pack_documents
from lendhall.llm.tokens import Vocabulary
from lendhall.plans.scratch import scratch_path
from tests.llm.support import (
    COLLIDING_WORDS,
    documents,
    make_prose,
    query_duckdb,
    make_text_batch,
)
from tests.support import sample_data_path

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY = Vocabulary.from_file(WORD_BPE_PATH, 2)
TOKENIZER = Tokenizer.from_file(WORD_BPE_PATH)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\xa0\x00\x1c\x85\u0301\u030c'ΣİJe1.,😀",
    "'s",
    "The",
    "x" * 70,
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|Endoftext|>", " J\u030c", " I\u0307"]


def encoded(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_batch(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(make_text_batch(*texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def make_constant_token_pool(spark, part_ids: list[int], shards: int) -> ShardPool:
    """Build a pool in which every part consists of the same single token."""
    rows = [
        (part_id, part_id, 1, np.uint16(0).tobytes(), np.uint32(1).tobytes())
        for part_id in part_ids
    ]
    schema = "part bigint, content bigint, left int, terms binary, counts binary"
    corpus_stats = CorpusStatistics(np.array([len(rows)]), len(rows), len(rows))
    entries_df = spark.createDataFrame(rows, schema)
    return ShardPool(
        entries_df, corpus_stats, np.dtype("<u2"), shards, scratch_path(spark)
    )


def sequence_lengths(pieces: list[Row]) -> Counter:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def assert_best_neighbours(pieces: list[Row], texts: list[str], window: int) -> None:
    """Assert that each seed is followed by its top BM25 matches among documents with tokens remaining."""
    ids = list(map(encoded, texts))
    term_counts = list(map(Counter, ids))
    remaining = list(map(len, ids))
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    avg_length = mean(remaining)

    def bm25_score(seed: int, candidate: int) -> float:
        if ids[seed] == ids[candidate]:
            return -1
        length_norm = 1.2 * (0.25 + 0.75 * len(ids[candidate]) / avg_length)
        return sum(
            math.log((len(ids) + 1) / (doc_freqs[term] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for term, count in term_counts[candidate].items()
            if term in term_counts[seed]
        )

    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            best_score = max(
                bm25_score(seed, candidate)
                for candidate in range(len(ids))
                if remaining[candidate]
            )
            assert bm25_score(seed, piece.doc_id) == pytest.approx(best_score)
        remaining[piece.doc_id] -= piece.length
    assert not any(remaining)
    assert len(sequence_lengths(pieces)) == math.ceil(sum(map(len, ids)) / window)


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    assert encode_batch(VOCABULARY, texts) == list(map(encoded, texts))


def test_word_cache_overflow_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "SLOTS", 16)
    monkeypatch.setattr(word_cache, "CAPACITY", 500)
    uncached_vocabulary = Vocabulary(VOCABULARY.definition + " ", 2)
    for seed in range(12):
        texts = [make_prose(seed, 10 * seed**2), make_prose(seed + 1, 20)]
        assert encode_batch(uncached_vocabulary, texts) == list(map(encoded, texts))


def test_hash_collisions_do_not_affect_token_ids():
    for texts in ([COLLIDING_WORDS[0]], COLLIDING_WORDS, COLLIDING_WORDS[::-1]):
        assert encode_batch(VOCABULARY, texts) == list(map(encoded, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    texts = ["two  words\n\nand more ", None]
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    actual = encode_batch(Vocabulary.from_file(BYTE_BPE_PATH, 2), texts)
    assert actual == [encoded(text, tokenizer) for text in texts]


def test_scores_match_bm25_formula():
    shard = [[0, 0, 1], [1, 2, 2, 2, 3], [3]]
    doc_freqs = [2, 30, 5, 60]
    corpus_stats = CorpusStatistics(np.array(doc_freqs), documents=100, tokens=400)
    index = InvertedIndex(
        BagsOfWords.of(np.concatenate(shard), np.array([3, 5, 1])), corpus_stats
    )

    def bm25_score(document: list[int], term: int) -> float:
        idf = math.log(1 + (100 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        count = document.count(term)
        return idf * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(document) / 4))

    expected = [bm25_score(document, 1) + bm25_score(document, 2) for document in shard]
    [[scores]] = index.search(np.array([1, 2]), np.array([0, 2]))
    assert scores == pytest.approx(expected)


def test_every_token_is_packed_exactly_once(spark, many_partitions):
    rows = [(n, make_prose(n, n % 70)) for n in range(200)]
    rows += [
        (-1, None),
        (-2, " "),
        (None, "no id"),
        (300, make_prose(1, 30_000)),
        *[rows[9]] * 100,
    ]
    pieces = pack_documents(
        documents(spark, rows), VOCABULARY, 128, shard_tokens=9000
    ).collect()

    actual, expected = Counter(), Counter()
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    for doc_id, ids in ((doc_id, encoded(text)) for doc_id, text in rows):
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected

    num_full_windows, remainder = divmod(expected.total(), 128)
    assert remainder and sequence_lengths(pieces) == dict(
        enumerate([128] * num_full_windows + [remainder])
    )


def test_related_documents_share_windows(spark):
    words = sorted(
        word[:-4] for word in TOKENIZER.get_vocab() if word.endswith("ing</w>")
    )
    rng = np.random.default_rng(0)
    topics = rng.permutation(np.arange(400) % 10).tolist()
    texts = [
        " ".join(rng.choice(words[40 * topic : 40 * topic + 40], 30))
        for topic in topics
    ]
    docs_df = documents(spark, enumerate(texts))
    pieces = pack_documents(docs_df, VOCABULARY, 128, shard_tokens=4000).collect()

    topics_by_window = defaultdict(set)
    for piece in pieces:
        topics_by_window[piece.sequence_id].add(topics[piece.doc_id])
    assert (
        mean(len(window_topics) == 1 for window_topics in topics_by_window.values())
        > 0.75
    )
    repacked_df = pack_documents(
        docs_df.repartition(5), VOCABULARY, 128, shard_tokens=4000
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


def test_windows_use_best_neighbours_across_all_shards(spark):
    texts = [make_prose(n, 1 + n % 6) for n in range(150)] + [
        make_prose(0, 700),
        "a " * 47,
    ]
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)), VOCABULARY, 48, shard_tokens=300
    )
    assert_best_neighbours(pieces_df.collect(), texts, 48)


def test_search_is_repeated_when_seed_hits_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr("lendhall.llm.neighbours._HITS_PER_SEARCH", 48)
    monkeypatch.setattr("lendhall.llm.packing._SEEDS_PER_BLOCK", 6)
    texts = [make_prose(n % 40, 1 + n % 5) for n in range(60)]
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)), VOCABULARY, 48, shard_tokens=200
    )
    assert_best_neighbours(pieces_df.collect(), texts, 48)


def test_seed_query_includes_all_terms(spark):
    words = sorted(
        word[:-4] for word in TOKENIZER.get_vocab() if word.endswith("ing</w>")
    )
    repeated_words = words[:40]
    single_use_words = words[40:50]
    texts = [
        " ".join(repeated_words * 2 + single_use_words),
        *repeated_words,
        " ".join(single_use_words),
    ]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), VOCABULARY, 128
    ).collect()
    first_window = sorted(
        (piece.offset, piece.doc_id) for piece in pieces if piece.sequence_id == 0
    )
    assert [doc_id for _, doc_id in first_window[:2]] == [0, 41]
    assert_best_neighbours(pieces, texts, 128)


def test_dense_and_sparse_scoring_agree_on_filtered_index(monkeypatch):
    shard = np.random.default_rng(0).zipf(1.2, (600, 30)) % 2000
    bags = BagsOfWords.of(shard.ravel(), np.full(600, 30))
    index = InvertedIndex(
        bags, CorpusStatistics(np.bincount(bags.terms), len(shard), shard.size)
    )
    keep_mask = np.arange(600) % 3 > 0
    batch_scores = np.vstack(
        list(index.only(keep_mask).search(bags.terms, bags.offsets))
    )
    monkeypatch.setattr(bm25, "_DENSE_SHARE", 1)
    per_query_scores = [
        next(index.search(terms, np.array([0, len(terms)])))[0]
        for terms in map(np.unique, shard)
    ]
    assert np.allclose(
        batch_scores, np.array(per_query_scores)[:, keep_mask], rtol=1e-6, atol=0
    )


def test_seeds_are_batched_by_topic_but_packed_in_id_order(spark, monkeypatch):
    words = sorted(
        word[:-4] for word in TOKENIZER.get_vocab() if word.endswith("ing</w>")
    )
    rng = np.random.default_rng(0)
    topics = (words[:20], words[20:40])
    texts = [" ".join(rng.choice(topics[n % 2], 24)) for n in range(32)]
    seed_blocks, original_seeds = [], ShardPool.seeds
    monkeypatch.setattr(bm25, "_QUERIES_AT_ONCE", 8)
    monkeypatch.setattr(
        ShardPool,
        "seeds",
        lambda *args: seed_blocks.append(original_seeds(*args)) or seed_blocks[-1],
    )
    pieces = pack_documents(
        documents(spark, enumerate(texts)), VOCABULARY, 48
    ).collect()

    assert [len(set(batch % 2)) for batch in seed_blocks[0].parts.reshape(4, 8)] == [
        1
    ] * 4
    assert_best_neighbours(pieces, texts, 48)
    window_seeds = sorted(
        (piece.sequence_id, piece.doc_id) for piece in pieces if piece.offset == 0
    )
    assert window_seeds == sorted(window_seeds, key=lambda window_seed: window_seed[1])


def test_seed_selection_sort_size_is_independent_of_pool_size(spark, monkeypatch):
    pools = [
        make_constant_token_pool(spark, list(range(size)), shards=4)
        for size in (400, 4000)
    ]
    dataframe_cls = type(spark.range(0))
    sorted_row_counts = []
    original_order_by = dataframe_cls.orderBy
    monkeypatch.setattr(
        dataframe_cls,
        "orderBy",
        lambda df, *cols: sorted_row_counts.append(df.count())
        or original_order_by(df, *cols),
    )
    for pool in pools:
        assert pool.seeds(20).parts.tolist() == list(range(20))
    small_pool_count, large_pool_count = sorted_row_counts
    assert small_pool_count == large_pool_count < 400


def test_seeds_are_lowest_part_ids_despite_shard_skew(spark):
    part_ids = [*range(0, 1600, 8), *range(1600, 1700)]
    pool = make_constant_token_pool(spark, part_ids, shards=8)
    for limit in (1, 100, 250, 400):
        assert pool.seeds(limit).parts.tolist() == part_ids[:limit]


def test_duplicates_of_seed_rank_last(spark):
    rows = [
        (1, "red green blue"),
        (1, "red green blue"),
        (2, "one two three"),
        (3, "a b c"),
    ]
    pieces_df = pack_documents(documents(spark, rows), VOCABULARY, 8).orderBy(
        "sequence_id", "offset"
    )
    assert [piece.doc_id for piece in pieces_df.collect()] == [1, 2, 1, 3]


def test_packs_documents_that_fill_windows_exactly(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b c"), (2, "a b c d e f g")]), VOCABULARY, 4
    )
    assert sequence_lengths(pieces_df.collect()) == {0: 4, 1: 4, 2: 4}


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), VOCABULARY).isEmpty()


def test_job_packs_all_documents_with_minimal_padding(spark):
    data_dir = sample_data_path("sf0.01")
    tokens_by_doc = {
        doc_id: encoded(text)
        for doc_id, text in query_duckdb(data_dir, "SELECT doc_id, text FROM documents")
    }
    pieces = sorted(jobs.packed_sequences(spark, data_dir).collect())
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) == 4096 and len(lengths) == math.ceil(
        packed_counts.total() / 4096
    )
