"""Turn delimiters for formatted conversations, and escaping that prevents delimiter injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)

from lendhall.llm.content_parts import PartVisitor


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """Formats a turn as ``turn_start``, the role, ``role_end``, the content and ``turn_end``.

    The control strings are these delimiters, the placeholders and the ``reserved`` strings, with
    trailing whitespace stripped. Each starts with ``<`` and contains neither another control string
    nor a backslash, so none can form across a fragment boundary. As a visitor, the template returns
    a part's ``type`` and rendered ``text``.
    """

    turn_start: str = "<turn>"
    role_end: str = "<content>"
    turn_end: str = "</turn>\n"
    image_placeholder: str = "<image>"
    audio_placeholder: str = "<audio>"
    document_placeholder: str = "<document>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        for control in controls:
            if not re.fullmatch(r"<[^<\\]+", control):
                raise ValueError(
                    f"{control!r} needs one <, at its start, and no backslash"
                )
            if sum(other.startswith(control) for other in controls) > 1:
                raise ValueError(
                    f"{control!r} is the beginning of another control string"
                )

    @property
    def control_strings(self) -> list[str]:
        delimiters = (self.turn_start, self.role_end, self.turn_end)
        placeholders = (
            self.image_placeholder,
            self.audio_placeholder,
            self.document_placeholder,
        )
        return [
            control.rstrip() for control in (*delimiters, *placeholders, *self.reserved)
        ]

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the ``<`` of each control string, even if it is already escaped.

        All other text, including its backslashes, is left unchanged.
        """
        return regexp_replace(text, f"<{self._rest_of_control}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._rest_of_control}", "<")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.turn_end, 1)
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = array_remove(split(formatted, _escape_regex(self.turn_start)), "")
        return transform(turns, parse_turn)

    def text(self, part: Column) -> Column:
        return _make_fragment("text", coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        return _make_fragment("image", lit(self.image_placeholder))

    def audio(self, part: Column) -> Column:
        return _make_fragment("audio", lit(self.audio_placeholder))

    def document(self, part: Column) -> Column:
        return _make_fragment("document", lit(self.document_placeholder))

    @property
    def _rest_of_control(self) -> str:
        suffixes = "|".join(
            _escape_regex(control[1:]) for control in self.control_strings
        )
        return rf"(?=\\*+(?:{suffixes}))"


def _make_fragment(part_type: str, text: Column) -> Column:
    return struct(lit(part_type).alias("type"), text.alias("text"))


def _escape_regex(text: str) -> str:
    """Return a regex that matches ``text`` literally. ``text`` must not contain a backslash."""
    return rf"\Q{text}\E"
