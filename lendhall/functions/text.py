"""String length limits and normalisation. Lengths are in code points, and a space means U+0020."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    substring,
    trim,
)


def too_long(limits: Mapping[str, int]) -> Column:
    """Return whether any column exceeds its length limit, ignoring trailing spaces."""
    violations = (char_length(rtrim(name)) > limit for name, limit in limits.items())
    return reduce(or_, violations, lit(False))


def truncate_to_limits(limits: Mapping[str, int]) -> dict[str, Column]:
    """Return ``withColumns`` expressions that truncate each column to its length limit."""
    return {name: substring(name, 1, limit) for name, limit in limits.items()}


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")
