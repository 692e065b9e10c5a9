import itertools
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from lendhall.plans import turns
from lendhall.plans.components import connected_components
from lendhall.plans.joins import lookup_join, prefilter_by_keys, value_ranges
from lendhall.plans.ordering import assign_ids, with_running_aggregate, split_by_seq
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize, scratch_scope, get_shared_folder
from tests.support import assert_same_rows, collect_column, executed_plan, table


def test_assign_ids_follows_seq_order_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(10_000), 500)]
    rows = [(seq, rng.choice(["a", "a", "a", "b", None])) for seq in seqs]
    counters = {"a": itertools.count(2**40 + 1), "b": itertools.count(-4)}
    expected = [
        (seq, name, name and next(counters[name])) for seq, name in sorted(rows)
    ]

    df = table(spark, "seq bigint, name string", rows).repartition(5)
    result, last_ids = assign_ids(df, "id", col("name"), {"a": 2**40, "b": -5, "c": 9})
    assert_same_rows(result, expected)
    assert last_ids == {
        "a": next(counters["a"]) - 1,
        "b": next(counters["b"]) - 1,
        "c": 9,
    }


@pytest.mark.parametrize(
    ("aggregate", "plain"), [(F.sum, sum), (F.min, min), (F.max, max)]
)
def test_running_aggregates_carry_across_partitions(
    spark, many_partitions, aggregate, plain
):
    rng = random.Random(2)
    rows = [
        (rng.choice("abbbbbc"), n, rng.choice([None, n * 37 % 199 - 99]))
        for n in range(300)
    ]
    expected = []
    for group, n, _ in rows:
        values = [v for g, m, v in rows if g == group and m <= n and v is not None]
        expected.append((n, plain(values) if values else None))
    df = table(spark, "g string, n int, v bigint", rows)
    result = with_running_aggregate(df, "so_far", aggregate, col("v"), ["g"], ["n"])
    assert_same_rows(result.select("n", "so_far"), expected)


def test_batches_are_consecutive_and_complete(spark):
    seqs = [*range(90), 5, 5, 10**15]
    batch_dfs = split_by_seq(table(spark, "seq bigint", [(seq,) for seq in seqs]), 4)
    batches = [sorted(collect_column(df, "seq")) for df in batch_dfs]
    assert sum(batches, []) == sorted(seqs)
    assert len(batches) == 4 and min(map(len, batches)) > 15


@pytest.mark.parametrize(
    ("fold_limit", "block_size"), [(10_000, 100), (40, 16), (0, 1000), (0, 3)]
)
def test_resolve_claims_matches_sequential_processing(
    spark, monkeypatch, fold_limit, block_size
):
    monkeypatch.setattr(turns, "MAX_FOLDED_QUEUE", fold_limit)
    monkeypatch.setattr(turns, "BLOCK_SIZE", block_size)
    rng = random.Random(block_size)
    claims = []
    for seq in range(-100, 500):
        key = rng.choice([0, 0, 0, 0, 1, 1, rng.randrange(2, 9)])
        until = rng.choice([None, seq + 1, seq + 3, seq + rng.randrange(1, 60)])
        claims.append(
            (key, seq, turns.MAX_SEQ if key and rng.random() < 0.05 else until)
        )
    initial_holds = [(0, -95), (0, -80), (2, turns.MAX_SEQ), (3, 10), (3, 200), (99, 5)]

    held_until, expected = dict(initial_holds), []
    for key, seq, until in claims:
        if is_free := held_until.get(key) is None or seq > held_until[key]:
            held_until[key] = until
        expected.append((key, seq, until, is_free))

    claims_df = table(spark, "k bigint, seq bigint, until bigint", claims)
    initial_holds_df = table(spark, "k bigint, until bigint", initial_holds)
    hot_keys = turns.find_hot_keys(claims_df, "k")
    assert (hot_keys is None) == (fold_limit == 10_000)
    assert_same_rows(
        turns.resolve_claims(claims_df, initial_holds_df, "k", hot_keys), expected
    )


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_connected_components_of_chain_star_and_ring_graphs(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    ids = random.Random(3).sample(range(-(2**61), 2**61), 260)
    chain = ids[:200]
    star = ids[200:250]
    ring = ids[250:]
    edges = [*itertools.pairwise(chain), *itertools.pairwise(ring + ring[:1])]
    edges += [(star[0], leaf) for leaf in star[1:]] * 2
    edges_df = table(
        spark, "node bigint, parent bigint", [(max(e), min(e)) for e in edges]
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in sorted(group)[1:]
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_and_splits_skewed_partition(
    spark, configure, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        }
    )
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id > 50 THEN id END")
    df = spark.range(0, 9000, 1, 6).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    lookup_df = df.groupBy("key").count().filter("key IS NULL OR key % 2 = 0")
    result = lookup_join(df, lookup_df, "key", how).groupBy("key").max()
    expected = df.join(lookup_df, "key", how).groupBy("key").max()
    assert_same_rows(result, map(tuple, expected.collect()))
    assert "skew=true" in executed_plan(result)


def test_prefilter_applies_only_to_large_table_with_small_batch(spark):
    small_df = spark.range(3)
    large_df = spark.range(10**7)
    assert prefilter_by_keys(small_df, small_df, "id") is small_df
    assert prefilter_by_keys(large_df, large_df, "id") is large_df
    assert sorted(
        collect_column(prefilter_by_keys(large_df, small_df, "id"), "id")
    ) == [0, 1, 2]


def test_value_ranges_cover_all_values_and_isolate_outliers(spark):
    values = [-(2**63), 5, *range(10**9, 10**9 + 100), 2**63 - 1]
    ranges = value_ranges(table(spark, "id bigint", zip([*values, None])), col("id"))
    assert [value for low, high in ranges for value in range(low, high + 1)] == values
    assert value_ranges(spark.range(0), col("id")) == []


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_table_dir(materialize(outer_df))
        )
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert outer_df.count() == 3
    assert get_table_dir(outer_df).is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    stub = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(stub) == "hdfs:///shared"
