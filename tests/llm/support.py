"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendhall.llm.corpus import SCHEMAS
from lendhall.llm.texts import TextBatch
from tests.support import table

SYLLABLES = "ka lo mi ne ru sa te vo wi ya zu bre dho fé gür pla".split()

# Two words whose ``span_hashes`` collide.
COLLIDING_WORDS = ("hhoxukseaaaaaaaa", "xhtedktrcttxbvjb")

# Column names that the operators use internally.
CLASHING_NAMES = """
    address block bucket component count digest end epoch host kept key label length offset payload
    position rule row score shard size source_key start stretches target verdict weight words
""".split()


def make_prose(seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_junk_text(seed: int, num_words: int) -> str:
    """Generate low-quality text with hash symbols, all caps or pipes, depending on the seed."""
    text = make_prose(seed, num_words)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ][seed % 3]


def edited(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_text_batch(*texts: str | bytes | None) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.binary()))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra clashing columns. Rows may omit trailing fields."""
    return with_clashing_columns(table(spark, SCHEMAS["documents"], rows))


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(table(spark, SCHEMAS["pages"], rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra"))).repartition(3)


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id bigint, label int", rows)


def query_duckdb(folder: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(query).fetchall()
