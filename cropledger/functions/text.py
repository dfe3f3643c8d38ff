"""Clean and normalize free text entered by farms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    nullif,
    replace,
    split,
    substring,
    upper,
)

ASCII_SPACE = " \t\n\v\f\r"

# The word "farm", and the character that marks a header such as 品名代码 in a product code cell.
FARM_WORD = "农场"
HEADER_MARKER = "品"

PRODUCT_CODE_LENGTH = 4


def trim_text(text: Column | str) -> Column:
    """Trim ASCII whitespace from both ends; ideographic spaces are preserved."""
    return btrim(text, lit(ASCII_SPACE))


def clean_label(text: Column | str) -> Column:
    """Normalize a plot, order or customer label: trim, uppercase, and convert empty to null."""
    return upper(nullif(trim_text(text), lit("")))


def remove_farm_word(text: Column | str) -> Column:
    """Remove every occurrence of the word "farm"."""
    return replace(text, lit(FARM_WORD), lit(""))


def clean_farm_name(text: Column | str) -> Column:
    """Normalize a free-text origin or destination to the ledger's farm name format."""
    return trim_text(remove_farm_word(text))


def product_code(cell: Column | str) -> Column:
    """Extract a cell's leading product code: ``1001.0`` and ``10010203`` both give ``1001``."""
    return coalesce(substring(cell, 1, PRODUCT_CODE_LENGTH), lit(""))


def resplit_cells(cells: Column | str) -> Column:
    """Split cells on embedded commas, shifting later cells as the legacy importer did."""
    return split(array_join(cells, ",", ""), ",", -1)
