"""Typed content parts of a chat message, and visitors that map a part to a column expression."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, isnotnull, lit, struct, when

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def make_part(part_type: str, **fields: Column) -> Column:
    """Build a part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"not fields of a part: {', '.join(sorted(unknown))}")
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Defines one column expression per part type. ``visit`` dispatches on each part's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on type. A null or unknown type is a document if it has a ``uri``, otherwise text."""
        part_type = part["type"]
        has_uri = isnotnull(part["uri"]) & ~part_type.eqNullSafe("text")
        return (
            when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when((part_type == "document") | has_uri, self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens that a model's encoders substitute for an attachment's placeholder.

    An image uses one token per square patch after downscaling to fit ``max_side``. A dimension,
    duration or page count that is null, non-positive or non-finite falls back to its default.
    """

    patch_side: int = 28
    max_side: int = 1792
    default_side: int = 448
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(None).cast("bigint")

    def image(self, part: Column) -> Column:
        sides = [
            _positive_or_default(part[name], self.default_side)
            for name in ("width", "height")
        ]
        divisor = greatest(*sides, lit(self.max_side)) * self.patch_side
        patches_x, patches_y = (ceil(side * self.max_side / divisor) for side in sides)
        return patches_x * patches_y

    def audio(self, part: Column) -> Column:
        return ceil(
            _positive_or_default(part["seconds"], self.default_seconds)
            * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return ceil(_positive_or_default(part["pages"], 1) * self.tokens_per_page)


def _positive_or_default(value: Column, default: int) -> Column:
    value = value.cast("double")
    return when((value > 0) & (value < float("inf")), value).otherwise(default)
