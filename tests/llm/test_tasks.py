import zipfile
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql.functions import spark_partition_id

from lendhall import cli
from lendhall.llm import jobs
from lendhall.llm.tasks import (
    map_batches,
    repartition_small_input,
    prepare_workers,
    settle,
    materialize_and_clean_up,
)
from tests.support import ROOT, collect_column, sample_data_path


def test_materialize_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")

    def build():
        intermediate_dfs.append(settle(spark.range(3), "zstd"))
        return intermediate_dfs[0].filter("id > 0")

    assert sorted(collect_column(materialize_and_clean_up(spark, build), "id")) == [
        1,
        2,
    ]
    paths = [Path(urlsplit(uri).path) for uri in intermediate_dfs[0].inputFiles()]
    assert paths and all(".zstd." in path.name and not path.exists() for path in paths)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


def test_package_is_shipped_to_workers_once(spark):
    prepare_workers(spark)
    prepare_workers(spark)
    [archive] = spark.sparkContext.listFiles
    assert "lendhall/llm/texts.py" in zipfile.ZipFile(urlsplit(archive).path).namelist()


def test_jobs_are_documented_and_run_from_cli(spark, tmp_path, monkeypatch):
    discovered_jobs = cli.discover_jobs(jobs)
    docs = (ROOT / "docs" / "corpus.md").read_text(encoding="utf-8")
    assert len(discovered_jobs) == 13 and all(
        f"| `{name}` |" in docs for name in discovered_jobs
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_args = [
        "--archive-dir",
        f"{tmp_path}/archive",
        "--result-dir",
        f"{tmp_path}/result",
    ]
    cli.main(
        ["warc_archive", sample_data_path("sf0.001"), *output_args], discovered_jobs
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 50
    assert list(tmp_path.glob("archive/*.warc.gz"))


def test_batch_size_is_bounded_for_large_rows(spark):
    large_rows_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat('x', 100000) || id AS text"
    )
    sizes_df = map_batches(
        large_rows_df, lambda batch: [{"size": [batch.nbytes]}], "size bigint"
    )
    assert max(row.size for row in sizes_df.collect()) < 5 * 2**20


def test_only_single_small_file_is_repartitioned_across_all_cores(spark):
    one_file_df, two_files_df = (
        settle(spark.range(1000, numPartitions=n)) for n in (1, 2)
    )
    repartitioned_df = repartition_small_input(one_file_df).withColumn(
        "task", spark_partition_id()
    )
    assert sorted(collect_column(repartitioned_df, "id")) == list(range(1000))
    assert (
        len(set(collect_column(repartitioned_df, "task")))
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_input(two_files_df) is two_files_df
