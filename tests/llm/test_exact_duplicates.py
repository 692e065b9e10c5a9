import hashlib
import re
from collections import defaultdict

import pytest

from lendhall.llm import jobs
from lendhall.llm.exact_duplicates import (
    Chunker,
    find_exact_duplicates,
    build_chunk_recipes,
)
from lendhall.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.support import documents, make_prose, query_duckdb
from tests.support import assert_same_rows, sample_data_path, collect_tuples

LONG = make_prose(1, 200_000)
ONE = make_prose(2, 900)
OTHER = make_prose(3, 900)
TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\r\n",
        "a b",
        "a \x0b\x0c b",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x00b",
    ),
    *(LONG, LONG.replace(" ", "\n\n"), LONG[:-1] + "!", "a" * 50_000, "a" * 50_001),
    *(ONE + OTHER, OTHER + ONE, ONE + ONE + OTHER, *[ONE] * 40),
]


def expected_rows(texts: list[str | None]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(16, 64, 200, fingerprint_bits=2)]
)
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, many_partitions, chunker
):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, "no id")]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), chunker), expected_rows(TEXTS)
    )


def test_chunks_reconstruct_text_and_respect_size_limits(spark):
    texts = [LONG, "a" * 50_000, ""]
    chunks = sorted(
        collect_tuples(Chunker().chunks(documents(spark, enumerate(texts))))
    )
    for doc_id, text in enumerate(texts):
        *full_chunks, last_chunk = (
            content
            for chunk_doc_id, _, _, content, _ in chunks
            if chunk_doc_id == doc_id
        )
        assert b"".join([*full_chunks, last_chunk]) == text.encode()
        assert all(512 <= len(content) <= 16384 for content in full_chunks)


def test_insertion_changes_only_nearby_chunks(spark):
    docs_df = documents(spark, enumerate([LONG, "new " + LONG]))
    recipes = dict(collect_tuples(build_chunk_recipes(docs_df), "doc_id", "recipe"))
    assert len(recipes[0]) > 300 and recipes[0][0] != recipes[1][0]
    assert recipes[0][-300:] == recipes[1][-300:]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_path("sf0.01")
    assert_same_rows(
        jobs.exact_duplicates(spark, data_dir),
        query_duckdb(data_dir, EXACT_DUPLICATES_SQL),
    )
