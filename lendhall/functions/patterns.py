"""Conversion of search terms to LIKE patterns, and pattern matching.

In a term, ``%`` matches any sequence of characters, ``_`` matches one code point, and a backslash
escapes the next character. Terms are always passed as values, so quotes and SQL are plain text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    char_length,
    concat,
    contains,
    length,
    like,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_ESCAPE_PATTERN = r"(?s)(\\[%_\\])|\\(.)"
_ESCAPED_CHAR_PATTERN = r"(?s)\\(.)"
_LITERAL_RUN_PATTERN = r"(?s)((?:\\.|[^%_\\])++)"
_SINGLE_LITERAL_PATTERN = rf"\A%+{_LITERAL_RUN_PATTERN}%+\z"
_WILDCARDS_ONLY_PATTERN = r"\A[%_]*\z"


def contains_pattern(term: Column) -> Column:
    """Build a LIKE pattern that matches ``term`` anywhere in a string.

    Spark rejects a backslash before an ordinary character, so those backslashes are removed.
    """
    return regexp_replace(concat(lit("%"), term, lit("%")), _ESCAPE_PATTERN, "$1$2")


def longest_literal(pattern: Column) -> Column:
    """Return the longest literal that every match must contain; empty for an all-wildcard pattern."""
    literals = transform(
        regexp_extract_all(pattern, lit(_LITERAL_RUN_PATTERN)),
        lambda literal: regexp_replace(literal, _ESCAPED_CHAR_PATTERN, "$1"),
    )
    return aggregate(
        literals,
        lit(""),
        lambda acc, x: when(char_length(x) > char_length(acc), x).otherwise(acc),
    )


def classify_pattern(pattern: Column) -> Column:
    """Classify a contains pattern as a single ``literal`` or only ``wildcards``; otherwise null."""
    return when(pattern.rlike(_SINGLE_LITERAL_PATTERN), "literal").when(
        pattern.rlike(_WILDCARDS_ONLY_PATTERN), "wildcards"
    )


def matches_like_pattern(
    text: Column, pattern: Column, literal: Column, pattern_type: Column
) -> Column:
    """Evaluate ``text LIKE pattern`` for a per-row pattern, given its longest literal and type.

    Spark recompiles a non-constant pattern for every row, so common pattern types use a fast path.
    """
    return (
        when(~contains(text, literal), False)
        .when(pattern_type == "literal", True)
        .when(
            pattern_type == "wildcards",
            char_length(text) >= length(replace(pattern, lit("%"))),
        )
        .otherwise(like(text, pattern))
    )
