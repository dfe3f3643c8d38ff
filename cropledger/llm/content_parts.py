"""Typed content parts of a chat message, and visitors that convert them to column expressions.

A part is a struct with the ``PART_FIELDS`` schema. Text parts set ``text``. All other parts are
attachments with a ``uri`` and type-specific size metadata. Inapplicable or unknown fields are null.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    forall,
    from_json,
    greatest,
    lit,
    size,
    struct,
    when,
)

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "duration_ms": "int",
    "pages": "int",
}
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a part struct of the given type. Omitted fields are null."""
    if unknown_fields := sorted(fields.keys() - PART_FIELDS.keys()):
        raise ValueError(f"a part has no fields {', '.join(unknown_fields)}")
    values = {"type": lit(part_type), **fields}
    return struct(
        *(values.get(n, lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


def plain_parts(text: Column) -> Column:
    """Wrap plain text in an array containing a single text part."""
    return array(content_part(TEXT, text=text))


def parts_from_json(content: Column) -> Column:
    """Parse a JSON array of typed parts, falling back to plain text for any other content."""
    parts = from_json(content, PARTS_TYPE)
    is_typed = (size(parts) > 0) & forall(parts, lambda part: part["type"].isNotNull())
    return when(content.rlike(r"^\s*\[") & is_typed, parts).otherwise(
        plain_parts(content)
    )


class PartVisitor(ABC):
    """Builds a column expression from one method per part type.

    The methods run once, when the query is built. Each row's parts are then dispatched by a
    ``CASE`` expression in the JVM.
    """

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part or type is treated as text."""
        part_type = coalesce(part["type"], lit(TEXT))
        return (
            when(part_type == TEXT, self.text(part))
            .when(part_type == IMAGE, self.image(part))
            .when(part_type == AUDIO, self.audio(part))
            .when(part_type == DOCUMENT, self.document(part))
            .otherwise(self.unknown(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part of ``width`` by ``height`` pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part of length ``duration_ms``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a document part with a ``pages`` count."""

    @abstractmethod
    def unknown(self, part: Column) -> Column:
        """Return the expression for an attachment of any other type."""


def _positive_or_default(value: Column, default: int) -> Column:
    return when(value > 0, value).otherwise(default).cast("bigint")


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens that a model's encoders substitute for an attachment's placeholder.

    An image uses one token per square patch after being downscaled to fit ``longest_side``. Missing
    or non-positive sizes default to ``longest_side``, one second or one page.
    """

    patch_pixels: int = 28
    longest_side: int = 1344
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(None)

    def image(self, part: Column) -> Column:
        sides = [
            _positive_or_default(part[side], self.longest_side)
            for side in ("width", "height")
        ]
        divisor = greatest(*sides, lit(self.longest_side)) * self.patch_pixels
        patch_cols, patch_rows = (
            ceil(side * self.longest_side / divisor) for side in sides
        )
        return patch_cols * patch_rows

    def audio(self, part: Column) -> Column:
        return ceil(
            _positive_or_default(part["duration_ms"], 1000)
            * self.audio_tokens_per_second
            / 1000
        )

    def document(self, part: Column) -> Column:
        return _positive_or_default(part["pages"], 1) * self.tokens_per_page

    def unknown(self, part: Column) -> Column:
        return lit(1)
