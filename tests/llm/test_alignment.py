import hashlib
import os
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendhall.llm import jobs, presets
from lendhall.llm.alignment import align_tokenizers
from lendhall.llm.token_links import TokenLinker
from tests.llm.support import (
    COLLIDING_WORDS,
    documents,
    make_prose,
    query_duckdb,
    make_text_batch,
)
from tests.support import assert_same_rows, sample_data_path

PATH_A, PATH_B = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in presets.ALIGNMENT_TOKENIZER_FILES
)
A = Tokenizer.from_file(PATH_A)
B = SentencePieceProcessor(model_file=PATH_B)
A.encode_special_tokens = True
TOKENIZER_FILES = presets.get_alignment_tokenizers()
WORDWISE_LINKER = TokenLinker(*(file.load() for file in TOKENIZER_FILES))
FULL_TEXT_LINKER = TokenLinker(
    *(replace(file.load(), is_wordwise=False) for file in TOKENIZER_FILES)
)

EDGE_CASE_STRINGS = [
    *"   \n\n\r\t\xa0\x85\u2003\x00\x1c\u0301'e1..,éàßж日😀▁\ufffd",
    "'s",
    "The",
    "x" * 30,
]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>", *COLLIDING_WORDS]


def aligned(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Compute the reference token links and alignment groups for the full text, byte by byte."""
    if not text:
        return [], []
    encoding = A.encode(f" {text}", add_special_tokens=False)
    ids_b = B.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, map(B.id_to_piece, ids_b))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return [], []
    tokenizations = (encoding.ids, encoding.tokens), (ids_b, pieces)
    tokens_by_byte = (
        [(i, ids[i]) for i, token in enumerate(tokens) for _ in token]
        for ids, tokens in tokenizations
    )
    links = [(a[1], b[1]) for a, b in dict.fromkeys(zip(*tokens_by_byte, strict=True))]

    token_ends = [
        dict(zip(accumulate(map(len, tokens)), ids)) for ids, tokens in tokenizations
    ]
    groups = [([], [])]
    for end in sorted({*token_ends[0], *token_ends[1]}):
        for group_ids, id_by_end in zip(groups[-1], token_ends):
            group_ids.extend([id_by_end[end]] if end in id_by_end else [])
        if end in token_ends[0] and end in token_ends[1]:
            groups.append(([], []))
    return links, groups[:-1]


def notation(groups: list[tuple]) -> bytes:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    ).encode()


def brute_force_alignment(rows: list[tuple]) -> list[tuple]:
    alignments = [(doc_id, *aligned(text)) for doc_id, text in rows]
    link_counts = Counter(link for _, links, _ in alignments for link in links)
    max_counts = defaultdict(int)
    for (_, id_b), count in link_counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(len(groups), len(links)),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            notation(groups),
        )
        for doc_id, links, groups in alignments
    ]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=500)
def test_wordwise_and_full_text_linkers_match_reference(texts):
    expected = list(map(aligned, texts))
    for linker in (WORDWISE_LINKER, FULL_TEXT_LINKER):
        links = linker.link(make_text_batch(*texts))
        assert list(zip(links.a, links.b)) == [
            link for doc_links, _ in expected for link in doc_links
        ]
        assert links.notation() == [notation(groups) for _, groups in expected]


@pytest.mark.parametrize(("spill_links", "fan_in"), [(2**22, 128), (200, 4)])
def test_edge_cases_match_brute_force_across_spill_settings(
    spark, configure, spill_links, fan_in
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rows = [(n, make_prose(n, n % 40)) for n in range(90)]
    rows += [
        (-1, None),
        (-2, " "),
        (-3, "a▁b"),
        (None, "no id"),
        (99, make_prose(1, 40_000)),
    ]
    rows += [rows[9]] * 30
    result_df = align_tokenizers(
        documents(spark, rows), *TOKENIZER_FILES, spill_links=spill_links, fan_in=fan_in
    )
    actual = [(*row[:-1], notation(row.groups)) for row in result_df.collect()]
    assert_same_rows(actual, brute_force_alignment(rows))


def test_tied_links_all_count_as_best(spark):
    links, _ = aligned("dass")
    assert len(links) == 2 and links[0][1] == links[1][1]
    [row] = align_tokenizers(
        documents(spark, [(1, "dass")]), *TOKENIZER_FILES
    ).collect()
    assert (row.n_groups, row.n_best, row.count_sum) == (1, 2, 2)


def test_handles_empty_input_and_null_text(spark):
    assert align_tokenizers(documents(spark, []), *TOKENIZER_FILES).isEmpty()
    [row] = align_tokenizers(documents(spark, [(1, None)]), *TOKENIZER_FILES).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, [])


def test_job_matches_brute_force(spark):
    data_dir = sample_data_path("sf0.001")
    expected = [
        (*row, hashlib.sha256(groups).hexdigest() if groups else "")
        for *row, groups in brute_force_alignment(
            query_duckdb(data_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    assert_same_rows(jobs.tokenizer_alignment(spark, data_dir), expected)
