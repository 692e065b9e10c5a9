import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhall.llm.corpus import deduplicate_by_id
from lendhall.llm.samples import collect_texts, sample_labels, sample_labelled_texts
from lendhall.llm.texts import TextBatch, rolling_hashes, span_hashes
from tests.llm.support import documents, make_labels_df, make_text_batch
from tests.support import assert_same_rows, collect_column, table

batches = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c\xa0aZÉ😀", max_size=12), max_size=8
)


@given(batches)
@settings(deadline=None)
def test_batch_operations_match_per_text_operations(rows):
    texts = make_text_batch(*rows)
    encoded = [(row or "").encode() for row in rows]
    assert list(texts) == texts.to_arrow().to_pylist() == encoded
    assert list(texts.lowered()) == [text.lower() for text in encoded]
    assert list(texts.squeezed()) == [
        re.sub(rb"[\x20\x09-\x0D]+", b" ", text) for text in encoded
    ]
    assert [text for _, sub_batch in texts.slices(150) for text in sub_batch] == encoded

    starts, lengths, offsets = texts.words()
    words = [
        texts.data[start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == [
        text.split() for text in encoded
    ]


def test_text_batch_handles_sliced_and_chunked_arrays():
    array = pa.array(["a", None, "bc", "def"])
    assert list(TextBatch.of(array[2:3])) == [b"bc"]
    assert list(TextBatch.of(pa.chunked_array([array[:2], array[3:]]))) == [
        b"a",
        b"",
        b"def",
    ]
    assert list(TextBatch.of(pa.chunked_array([], pa.string()))) == []


def test_span_hashes_are_content_sensitive_and_position_independent():
    spans = [
        b"\0" * size + suffix for size in range(100) for suffix in (b"", b"a", b"b")
    ]
    texts = make_text_batch(*spans, *reversed(spans))
    hashes = span_hashes(texts.data, texts.offsets[:-1], texts.lengths).tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(spans)


def test_rolling_hash_depends_only_on_its_window():
    data = np.random.default_rng(1).integers(0, 256, 300).astype(np.uint8)
    for width in (1, 2, 7, 16, 33):
        expected = [
            rolling_hashes(data[start : start + width], width)[0]
            for start in range(301 - width)
        ]
        assert rolling_hashes(data, width).tolist() == expected
        assert len(rolling_hashes(data[: width - 1], width)) == 0


def test_deduplicate_by_id_keeps_minimum_row(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (2, None), (None, "c"), (3, "d")]
    deduplicated_df = deduplicate_by_id(table(spark, "doc_id int, text string", rows))
    assert_same_rows(deduplicated_df, [(1, "a"), (2, None), (3, "d")])


def test_balanced_sample_is_bounded_and_independent_of_partitioning(spark):
    skewed_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(3000)]
    )
    sample_df = sample_labels(skewed_df, 40, balanced=True)
    assert (
        sample_df.count() == 40 and 12 <= sum(collect_column(sample_df, "label")) <= 28
    )
    assert collect_column(sample_df, "doc_id") == collect_column(
        sample_labels(skewed_df.repartition(5), 40, True), "doc_id"
    )


def test_text_sample_respects_byte_limit_without_truncating(spark):
    rows = [(0, "x" * 500), *((doc_id, "y" * 10) for doc_id in range(1, 9))]
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(20)])
    examples = sample_labelled_texts(documents(spark, rows), labels_df, 9)
    assert collect_texts(examples, 55)["text"].to_pylist() == ["y" * 10] * 5
