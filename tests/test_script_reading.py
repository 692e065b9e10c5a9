"""SQL scripts parse identically regardless of file, split and block boundaries."""

import random

import pytest
from lendhall.operators.loading import bulk_load
from lendhall.sources import clauses
from lendhall.sources.inserts import read_scripts
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"')(;,\\\n\r -",
    "--",
    "/*",
    "*/",
    "''",
    "NULL",
    "VALUES (",
    "ё",
    "😀",
    "');",
]


@pytest.fixture
def small_pieces(configure, monkeypatch) -> None:
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    monkeypatch.setattr(clauses, "BLOCK_RECORDS", 3)


def write(folder, **scripts: str) -> list[str]:
    for name, text in scripts.items():
        (folder / name).write_bytes(text.encode())
    return [str(folder / name) for name in scripts]


def test_parses_special_characters_across_split_boundaries(
    spark, tmp_path, small_pieces
):
    rng = random.Random(1)

    def random_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 5, 40])))

    def random_separator() -> str:
        comment = random_text().replace("\n", "").replace("\r", "").replace("/", "")
        return rng.choice(["", " ", "\r\n", f"--{comment}\n", f" /* {comment}\n */"])

    def build_script(rows: list[tuple]) -> str:
        statements = []
        for offset in range(0, len(rows), 7):
            escaped_rows = [
                (name.replace("'", "''"), year)
                for name, year in rows[offset : offset + 7]
            ]
            values = ",".join(
                f"{random_separator()}('{name}'{random_separator()}, {year}{random_separator()})"
                for name, year in escaped_rows
            )
            statements.append(
                f"{random_separator()}INSERT INTO authors (name,birth_year){random_separator()}VALUES{values};"
            )
        return "".join(statements) + random_separator()

    first_rows, second_rows = (
        [(random_text(), rng.randint(-9, 9)) for _ in range(60)] for _ in range(2)
    )
    paths = write(
        tmp_path,
        **{
            "z [1].sql": build_script(first_rows),
            "empty": "",
            "a 50%": build_script(second_rows),
        },
    )
    parsed = read_scripts(spark, [*paths, paths[0]])
    expected = [
        (seq, *row) for seq, row in enumerate(first_rows + second_rows + first_rows, 1)
    ]
    assert sorted(collect_tuples(parsed.rows, "seq", "name", "birth_year")) == expected
    assert collect_tuples(parsed.unreadable) == []
