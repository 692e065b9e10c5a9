from datetime import date

import pytest

from lendhall import cli, open_library
from tests.support import ROOT, documented_columns, collect_tuples, write_data_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch) -> None:
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_changes_saved_by_one_job_are_visible_to_another(spark, tmp_path, capsys):
    data_dir = write_data_folder(tmp_path / "data", reader_requests=[(1, "Ива Лор")])
    library_dir = str(tmp_path / "library")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "add_readers",
            data_dir,
            "--library-dir",
            library_dir,
            "--result-dir",
            result_dir,
        ]
    )
    assert collect_tuples(spark.read.parquet(result_dir), "status") == [("ok",)]
    readers_df = open_library(spark, library_dir).readers
    assert collect_tuples(readers_df, "registration_date") == [(date.today(),)]

    cli.main(["list_readers", library_dir])
    assert "Ива Лор" in capsys.readouterr().out


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["burn_books", "d"])


def test_every_job_is_documented():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert all(f"`{job}`" in readme and documented_columns(job) for job in cli.JOBS)
