import re
from collections import Counter

import pytest

from lendhall.llm.samples import sample_labels, uniform_hash
from tests.llm.support import make_labels_df
from tests.support import collect_column, executed_plan, collect_tuples

LABELS = [(n, int(n % 10 > 0)) for n in range(1000)]


@pytest.mark.parametrize("balanced", [False, True])
def test_sample_selects_lowest_weighted_hashes_without_cross_join(spark, balanced):
    labels_df = make_labels_df(spark, LABELS)
    class_sizes = Counter(label for _, label in LABELS)
    ranked = sorted(
        (hash_value * (class_sizes[label] if balanced else len(LABELS)), doc_id)
        for doc_id, label, hash_value in collect_tuples(
            labels_df.withColumn("chance", uniform_hash("doc_id"))
        )
    )
    sample_df = sample_labels(labels_df.repartition(5), 60, balanced)
    assert not re.search("Cartesian|NestedLoop", executed_plan(sample_df))
    assert sorted(collect_column(sample_df, "doc_id")) == sorted(
        doc_id for _, doc_id in ranked[:60]
    )
    assert sample_labels(make_labels_df(spark, []), 60, balanced).isEmpty()
