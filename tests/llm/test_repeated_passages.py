import hashlib
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhall.llm import jobs
from lendhall.llm.phrases import PrefixFreeParser
from lendhall.llm.repeated_passages import remove_repeated_passages
from lendhall.llm.suffix_order import sort_windows
from tests.llm.support import (
    documents,
    edited,
    make_prose,
    query_duckdb,
    make_text_batch,
)
from tests.support import assert_same_rows, sample_data_path


def brute_force_repeated_passages(texts: list[str | None], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        rows.append((doc_id, len(data), spans, remaining))
    return rows


def run_passage_removal(spark, rows, *options) -> list[tuple]:
    result_rows = remove_repeated_passages(documents(spark, rows), *options).collect()
    return sorted(
        (n, size, list(map(tuple, spans)), remaining)
        for n, size, spans, remaining in result_rows
    )


@given(
    st.lists(st.text("ab\0", min_size=30, max_size=90), min_size=1, max_size=4),
    st.integers(1, 30),
    st.sampled_from([1, 3, 8, 1000]),
)
@settings(deadline=None, max_examples=300)
def test_suffix_array_from_prefix_free_parse_sorts_all_windows(rows, length, period):
    texts = make_text_batch(*rows, rows[0][:40] * 2)
    window_counts = texts.lengths - length + 1
    order = sort_windows(texts, PrefixFreeParser(length, period))

    windows = [
        text[start : start + length]
        for text, count in zip(texts, window_counts)
        for start in range(count)
    ]
    ordered = [windows[index] for index in order.suffix_array]
    assert ordered == sorted(windows)
    assert order.differs.tolist() == [a != b for a, b in zip([None, *ordered], ordered)]


def test_parse_reconstructs_texts_from_distinct_prefix_free_phrases():
    base = make_prose(1, 200)
    parser = PrefixFreeParser()
    texts = make_text_batch(base, edited(base, 1, 3), base, "z" * 100)
    parse = parser.parse(texts)
    overlap = parser.trigger_width
    phrases = list(parse.dictionary)
    ids_per_text = [
        parse.ids.data[start:end].tolist() for start, end in pairwise(parse.ids.offsets)
    ]

    assert len(set(phrases)) == len(phrases) < len(parse.ids.data) / 2
    for text, (*leading_ids, last_id) in zip(texts, ids_per_text):
        assert (
            b"".join(phrases[n][:-overlap] for n in leading_ids) + phrases[last_id]
            == text
        )
    non_final_phrases = {
        phrases[n] for phrase_ids in ids_per_text for n in phrase_ids[:-1]
    }
    suffixes = sorted(
        {
            phrase[start:]
            for phrase in non_final_phrases
            for start in range(len(phrase) - overlap)
        }
    )
    assert not any(later.startswith(earlier) for earlier, later in pairwise(suffixes))


def test_rejects_partition_size_of_one_excerpt(spark):
    with pytest.raises(ValueError, match="two excerpts"):
        run_passage_removal(spark, [], PrefixFreeParser(), 1)


def test_edge_case_texts_match_brute_force(spark):
    base = make_prose(1, 60, "abcdefgh")
    long_text = make_prose(2, 100_000)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            base,
            base[:99],
            base[:100],
            base[:150] + "|" + base[150:],
        ),
        *(base[100:200] + base[:100], "q" * 100, "q" * 101, "z" * 300_000, "ab" * 200),
        # This repeat starts inside a multi-byte character. Repeats must not span document boundaries.
        *("é" + "w" * 99, "ũ" + "w" * 99, "m" * 60, "m" * 60, "m" * 100),
        *(long_text, long_text[200_000:] + long_text[:999], base),
    ]
    rows = [*enumerate(texts), (4, base), (None, base)]
    assert run_passage_removal(spark, reversed(rows)) == brute_force_repeated_passages(
        texts, 100
    )


@pytest.mark.parametrize("crowd", [4096, 3])
def test_common_passage_and_near_duplicates_match_brute_force(
    spark, many_partitions, crowd
):
    passage = make_prose(1, 40)
    base = make_prose(2, 150)
    texts = [
        f"{make_prose(10 + n, n % 30)} {passage} {make_prose(500 + n, n % 7)}"
        for n in range(150)
    ]
    texts += [edited(base, seed, 5) for seed in range(100)]
    random.Random(0).shuffle(texts)
    assert run_passage_removal(
        spark, enumerate(texts), PrefixFreeParser(), crowd
    ) == brute_force_repeated_passages(texts, 100)


def test_short_windows_over_binary_alphabet_match_brute_force(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = ["".join(random.Random(n).choices("ab", k=n % 90)) for n in range(400)]
    assert run_passage_removal(
        spark, enumerate(texts), PrefixFreeParser(15, 4), 300
    ) == brute_force_repeated_passages(texts, 15)


def test_handles_input_without_repeats(spark):
    assert run_passage_removal(spark, []) == []
    assert run_passage_removal(
        spark, [(0, make_prose(1, 99))]
    ) == brute_force_repeated_passages([make_prose(1, 99)], 100)


def test_job_matches_brute_force(spark):
    data_dir = sample_data_path("sf0.01")
    texts = [
        text
        for (text,) in query_duckdb(
            data_dir, "SELECT text FROM documents ORDER BY doc_id"
        )
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_repeated_passages(texts, 100)
    ]
    assert_same_rows(jobs.repeated_passages(spark, data_dir), expected)
