"""Chat template control strings, with reversible escaping to keep them out of message text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cropledger.llm.content_parts import AUDIO, DOCUMENT, IMAGE, TEXT, PartVisitor
from cropledger.llm.frames import or_empty

ESCAPE = "\\"

# The type that the parser assigns to attachments of an unknown type.
OTHER = "other"


def _can_overlap(first: str, second: str) -> bool:
    """Return whether ``second`` can start inside ``first``, ignoring the trivial self-match."""
    suffixes = (first[i:] for i in range(first == second, len(first)))
    return any(
        suffix.startswith(second) or second.startswith(suffix) for suffix in suffixes
    )


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """Renders a turn as ``turn_start``, role, ``content_start``, parts and ``turn_end``.

    As a visitor, it renders each part as escaped text or a placeholder. ``text_break`` separates
    adjacent text parts, which could otherwise form a control string when concatenated.
    ``reserved`` lists additional strings that the tokenizer treats as special tokens.
    """

    turn_start: str = "<s>"
    content_start: str = "<|message|>"
    turn_end: str = "</s>"
    text_break: str = "<|text|>"
    image_placeholder: str = "<|image|>"
    audio_placeholder: str = "<|audio|>"
    document_placeholder: str = "<|document|>"
    other_placeholder: str = "<|attachment|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")

    def __post_init__(self) -> None:
        controls = self.controls
        if len(set(controls)) < len(controls) or any(
            len(c) < 2 or ESCAPE in c for c in controls
        ):
            raise ValueError(
                "control strings differ, have two characters or more and no backslash"
            )
        for first, second in product(controls, repeat=2):
            if _can_overlap(first, second):
                raise ValueError(f"{second!r} could start within {first!r}")

    @property
    def placeholders(self) -> dict[str, str]:
        """Mapping from attachment type to placeholder."""
        return {
            IMAGE: self.image_placeholder,
            AUDIO: self.audio_placeholder,
            DOCUMENT: self.document_placeholder,
            OTHER: self.other_placeholder,
        }

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in message text."""
        delimiters = self.turn_start, self.content_start, self.turn_end, self.text_break
        return *delimiters, *self.placeholders.values(), *self.reserved

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each control string's first character."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([re.escape(ESCAPE), *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def text(self, part: Column) -> Column:
        return self.escape(or_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return lit(self.image_placeholder)

    def audio(self, part: Column) -> Column:
        return lit(self.audio_placeholder)

    def document(self, part: Column) -> Column:
        return lit(self.document_placeholder)

    def unknown(self, part: Column) -> Column:
        return lit(self.other_placeholder)

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's parts."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.content_start))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns of ``role`` and ``parts`` (``type`` and ``text``)."""
        turns = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(turns, lambda turn: turn != ""), self._parse_turn)

    def _parse_turn(self, turn: Column) -> Column:
        header = substring_index(turn, self.content_start, 1)
        role = self.unescape(substr(header, lit(len(self.turn_start) + 1)))
        content = substr(turn, length(header) + len(self.content_start) + 1)
        for placeholder in self.placeholders.values():
            delimited = self.text_break + placeholder + self.text_break
            content = replace(content, lit(placeholder), lit(delimited))
        pieces = F.filter(
            split(content, re.escape(self.text_break)), lambda piece: piece != ""
        )
        return struct(
            role.alias("role"), transform(pieces, self._parse_piece).alias("parts")
        )

    def _parse_piece(self, piece: Column) -> Column:
        type_by_placeholder = map_from_arrays(
            lit([*self.placeholders.values()]), lit([*self.placeholders])
        )
        attachment_type = try_element_at(type_by_placeholder, piece)
        text = when(attachment_type.isNull(), self.unescape(piece))
        return struct(
            coalesce(attachment_type, lit(TEXT)).alias("type"), text.alias("text")
        )
