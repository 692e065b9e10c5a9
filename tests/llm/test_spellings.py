import random
import re
from collections import Counter
from collections.abc import Iterable
from os.path import commonprefix

from pyspark.sql.functions import col

from lendhall.llm import jobs
from lendhall.llm.spellings import group_spellings, extract_word_occurrences
from lendhall.llm.statements import SPELLING_VARIANTS_SQL
from lendhall.llm.tries import build_trie_paths
from tests.llm.support import documents, query_duckdb, with_clashing_columns
from tests.support import assert_same_rows, collect_column, sample_data_path, table


def extract_words(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def are_one_edit_apart(word: str, other: str) -> bool:
    prefix_len = len(commonprefix([word, other]))
    edits = ((1, 1), (1, 0), (0, 1))
    return word != other and any(
        word[prefix_len + left :] == other[prefix_len + right :]
        for left, right in edits
    )


def brute_force_spellings(
    occurrences: Iterable[str], min_length=5, min_count=3
) -> list[tuple]:
    counts = Counter(word for word in occurrences if len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def test_trie_node_ids_are_consistent_across_partitions_and_batches(
    spark, many_partitions, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rng = random.Random(1)
    suffixes = ["".join(rng.choices("ab😀", k=n % 6 + 1)) for n in range(400)]
    words = sorted(
        {rng.choice(["", "b" * 30, "b" * 30]) + suffix for suffix in suffixes}
    )
    words_df = table(spark, "word_id bigint, word string", enumerate(words))
    paths = dict(build_trie_paths(words_df, col("word")).collect())

    prefix_nodes = {
        (words[n][:depth], node) for n in paths for depth, node in enumerate(paths[n])
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len(set(dict(prefix_nodes).values()))
    )
    for n, word in enumerate(words):
        assert len(paths[n]) > max(
            len(commonprefix([word, w])) for w in words if w != word
        )


def test_dense_vocabulary_matches_brute_force(spark, many_partitions):
    rng = random.Random(2)
    words = ["".join(rng.choices("aaab😀", k=rng.randint(1, 7))) for _ in range(3000)]
    words_df = with_clashing_columns(
        table(spark, "word string", zip([*words, None, ""]))
    )
    expected = brute_force_spellings(words, 1, 1)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_same_rows(group_spellings(words_df, 1, 1), expected)


def test_handles_edge_case_documents_ties_and_long_words(spark):
    long_word = "é" * 3000
    texts = [
        *(None, "", "tiny " * 9, "Horse,house;HOUSE horse " * 3, "hoyse " * 3),
        "hoRse2 mouse mouse",
        *(
            "Étage étage " * 3,
            "houses " * 4,
            f"{long_word} " * 6 + f"{long_word}é {long_word}x " * 3,
            "house",
        ),
    ]
    rows = [*enumerate(texts), (None, "mouse"), (3, texts[3])]
    words = [word for _, text in rows for word in extract_words(text)]
    occurrences_df = extract_word_occurrences(documents(spark, rows))
    assert sorted(collect_column(occurrences_df, "word")) == sorted(words)
    expected = brute_force_spellings(words)
    assert ("hoyse", "horse", "horse", 3, 2, 13) in expected
    assert_same_rows(group_spellings(occurrences_df), expected)


def test_empty_input_returns_no_words(spark):
    assert group_spellings(extract_word_occurrences(documents(spark, []))).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_path("sf0.01")
    assert_same_rows(
        jobs.spelling_variants(spark, data_dir),
        query_duckdb(data_dir, SPELLING_VARIANTS_SQL),
    )
