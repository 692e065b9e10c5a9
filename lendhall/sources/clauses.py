"""Split SQL scripts into clauses in parallel, regardless of file, statement or line size.

A clause is the text up to a closing parenthesis or semicolon outside quotes and comments: an
INSERT's header, one of its rows, or its terminator. Whether a character is quoted depends on all
preceding text. Each block of a file is therefore scanned from every possible start state, and the
resulting transitions are composed to find the actual state, as in Stehle and Jacobsen, "ParPaRaw:
Massively Parallel Parsing of Delimiter-Separated Raw Data" (2020).
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    arrays_zip,
    bool_and,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from lendhall.plans.joins import lookup_join
from lendhall.plans.scratch import materialize
from lendhall.sources.filesystem import HadoopPath, escape_glob

# Records per block. Records end at a closing parenthesis, so a block never splits --, /* or */.
BLOCK_RECORDS = 2048
# An unterminated quote can turn a whole file into one clause, too large for any task's memory.
MAX_CLAUSE_BYTES = 2**26

# The possible lexer states at the start of a block, each represented by its opening delimiter.
_OPENING_DELIMITERS = ("", "'", "--", "/*")
_QUOTED = r"'[^']*+'"
_COMMENT = r"--[^\r\n]*+[\r\n]|/\*.*?\*/"
# Replacing each match with group 1 leaves only clause terminators and any unclosed delimiter.
_NON_TERMINATOR_PATTERN = (
    rf"(?s)(?:[^);'/-]++|{_QUOTED}|{_COMMENT}|-(?!-)|/(?!\*))++|('|--|/\*).*+"
)
_CLAUSE_PATTERN = (
    r"(?s)(?:[^);'/-]++|'[^']*+'?+|--[^\r\n]*+|/\*.*?(?:\*/|\z)|[/-])++[);]?|[);]"
)
_QUOTED_OR_COMMENT_PATTERN = r"(?s)('[^']*+'?+)|--[^\r\n]*+|/\*.*?\*/"

_SPLIT_KEYS = ["file", "split"]
_ENTRY_STATE_TYPE = pa.struct(
    {
        "script": pa.int32(),
        "file": pa.string(),
        "split": pa.int64(),
        "state": pa.int32(),
        "clauses": pa.int64(),
        "statements": pa.int64(),
    }
)


def read_clauses(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read clauses from the UTF-8 files at the given absolute paths, stripping comments.

    Trailing text in a file becomes an extra clause, which may have a closing parenthesis appended.

    Returns:
        A DataFrame with ``script``, the file's index in ``files``; ``statement`` and ``clause``,
        zero-based indexes within the file; and ``text``, null if it exceeds ``MAX_CLAUSE_BYTES``.
    """
    blocks = materialize(_read_blocks(spark, files))
    blocks_with_state = blocks.drop("outcomes").join(
        _resolve_start_states(blocks, files), [*_SPLIT_KEYS, "block"]
    )
    fragments = materialize(_split_into_clauses(blocks_with_state))
    clause_keys = ["script", "statement", "clause"]

    boundary_fragments = fragments.filter("at_edge")
    sizes = boundary_fragments.groupBy(clause_keys).agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    within_limit = col("bytes") <= MAX_CLAUSE_BYTES
    parts = collect_list(when(within_limit, struct("split", "block", "text")))
    full_text = when(bool_and(within_limit), array_join(sort_array(parts)["text"], ""))
    merged_clauses = (
        lookup_join(boundary_fragments, sizes, clause_keys, "inner")
        .groupBy(clause_keys)
        .agg(full_text.alias("text"))
    )

    text = col("text")
    has_comment = text.contains("--") | text.contains("/*")
    stripped_text = when(
        has_comment, regexp_replace(text, _QUOTED_OR_COMMENT_PATTERN, "$1")
    ).otherwise(text)
    interior_clauses = fragments.filter("NOT at_edge").select(*clause_keys, text)
    return interior_clauses.union(merged_clauses).withColumn("text", stripped_text)


def _read_blocks(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each block's ``text`` and compute its ``outcomes``, one transition per start state."""

    def compute_transition(delimiter: str) -> Column:
        terminators = regexp_replace(
            concat(lit(delimiter), "text"), _NON_TERMINATOR_PATTERN, "$1"
        )
        unclosed_delimiter = translate(terminators, ");", "")
        return struct(
            (
                array_position(lit(list(_OPENING_DELIMITERS)), unclosed_delimiter) - 1
            ).alias("state"),
            regexp_count(terminators, lit("[);]")).cast("bigint").alias("clauses"),
            regexp_count(terminators, lit(";")).cast("bigint").alias("statements"),
        )

    records = spark.read.text(
        [escape_glob(file) for file in sorted(set(files))], lineSep=")"
    )
    indexed_records = records.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        struct(monotonically_increasing_id().alias("place"), "value").alias("record"),
    )
    block_text = array_join(sort_array(collect_list("record"))["value"], ")")
    return (
        indexed_records.groupBy(
            *_SPLIT_KEYS, expr(f"record.place div {BLOCK_RECORDS}").alias("block")
        )
        .agg(concat(block_text, lit(")")).alias("text"))
        .withColumn("outcomes", array(*map(compute_transition, _OPENING_DELIMITERS)))
    )


def _resolve_start_states(blocks: DataFrame, files: Sequence[str]) -> DataFrame:
    """Return the start ``state`` and the clause and statement offsets per ``script`` and block.

    One task composes the transitions of a split's blocks, from each start state. Only the final
    results are collected to the driver, which amounts to a few numbers per input split.
    """

    def apply_transition(acc: Column, block: Column) -> Column:
        previous = element_at(acc, -1)
        transition = get(block["outcomes"], previous["state"].cast("int"))
        totals = (
            (previous[name] + transition[name]).alias(name)
            for name in ("clauses", "statements")
        )
        return array_append(acc, struct(transition["state"].alias("state"), *totals))

    def build_chain(state: int) -> Column:
        initial = expr(
            f"array(struct({state}L AS state, 0L AS clauses, 0L AS statements))"
        )
        return aggregate("blocks", initial, apply_transition)

    spark = blocks.sparkSession
    sorted_blocks = sort_array(collect_list(struct("block", "outcomes"))).alias(
        "blocks"
    )
    chains = array(*map(build_chain, range(len(_OPENING_DELIMITERS))))
    splits = materialize(
        blocks.groupBy(_SPLIT_KEYS).agg(sorted_blocks).withColumn("chains", chains)
    )

    splits_by_file = defaultdict(list)
    end_states = transform("chains", lambda chain: element_at(chain, -1))
    for row in sorted(splits.select(*_SPLIT_KEYS, end_states).collect()):
        splits_by_file[HadoopPath(spark, unquote(row.file)).absolute()].append(row)
    entry_states = []
    for script_index, path in enumerate(files):
        state = clause_offset = statement_offset = 0
        for file, split, transitions in splits_by_file[path]:
            entry_states.append(
                (script_index, file, split, state, clause_offset, statement_offset)
            )
            state, clause_count, statement_count = transitions[state]
            clause_offset = clause_offset + clause_count
            statement_offset = statement_offset + statement_count

    entry_states_df = spark.createDataFrame(
        pa.table(pa.array(entry_states, _ENTRY_STATE_TYPE))
    )
    selected_chain = get("chains", "state").alias("start")
    block_starts = arrays_zip(col("blocks.block").alias("block"), selected_chain)
    return (
        splits.join(entry_states_df, _SPLIT_KEYS)
        .select(*entry_states_df.columns, inline(block_starts))
        .select(
            *("script", *_SPLIT_KEYS, "block", "start.state"),
            (col("clauses") + col("start.clauses")).alias("clause"),
            (col("statements") + col("start.statements")).alias("statement"),
        )
    )


def _split_into_clauses(blocks: DataFrame) -> DataFrame:
    """Split blocks into clauses. A block's first and last are ``at_edge`` and may be partial."""
    delimiter = get(lit(list(_OPENING_DELIMITERS)), col("state").cast("int"))
    fragments = regexp_extract_all(concat(delimiter, "text"), lit(_CLAUSE_PATTERN), 0)
    # Encode each fragment as one character to count the statements that end before it.
    terminators = transform(
        "pieces", lambda fragment: when(fragment.endswith(";"), ";").otherwise(")")
    )
    index, fragment = col("index"), col("piece")
    preceding_statements = octet_length(replace(left("ends", index), lit(")")))
    fragment_text = when(index == 0, substr(fragment, length(delimiter) + 1)).otherwise(
        fragment
    )
    return (
        blocks.withColumn("pieces", fragments)
        .withColumn("ends", array_join(terminators, ""))
        .select("*", posexplode("pieces").alias("index", "piece"))
        .select(
            *("script", "split", "block"),
            (col("statement") + preceding_statements).alias("statement"),
            (col("clause") + index).alias("clause"),
            ((index == 0) | (index == octet_length("ends") - 1)).alias("at_edge"),
            fragment_text.alias("text"),
        )
    )
