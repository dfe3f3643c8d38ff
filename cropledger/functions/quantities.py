"""Parse, sum and format quantities. All arithmetic on weights is exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    instr,
    least,
    left,
    length,
    lit,
    regexp_extract,
    rpad,
    substr,
    when,
)

from cropledger.functions.text import trim_text
from cropledger.tables import QUANTITY_TYPE, TOTAL_TYPE

# Fast path: nearly every cell already fits the quantity type and only needs a cast.
_IN_RANGE_NUMBER_PATTERN = r"^-?\d{1,15}+(?:\.\d{0,3}+)?\z"
# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"^\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
# Any non-zero digit followed by this many zeros overflows the quantity type.
_OVERFLOW_ZERO_COUNT = 19


def parse_quantity(cell: Column) -> Column:
    """Parse a cell as a decimal number, truncated toward zero to three decimals.

    Invalid input gives 0: blanks, units, thousands separators, full-width digits, ``nan`` and
    magnitudes of 1e15 or more.
    """
    fast_path = when(cell.rlike(_IN_RANGE_NUMBER_PATTERN), cell.cast(QUANTITY_TYPE))
    return zero_if_null(
        fast_path.when(is_number(cell), truncate_to_thousandths(cell)[0])
    )


def is_number(text: Column) -> Column:
    """Return whether a string is a decimal number of any magnitude, with an optional exponent."""
    return text.rlike(_NUMBER_PATTERN)


def truncate_to_thousandths(text: Column) -> tuple[Column, Column]:
    """Return a numeric string as a quantity (null on overflow), along with the dropped digits.

    The string itself is truncated, since a cast would round 12.9999 to 13.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    shift = when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    num_digits = least(
        length(integer_part) + shift + 3, length(text) + _OVERFLOW_ZERO_COUNT
    )
    digits = concat(integer_part, fraction)
    num_digits = greatest(num_digits, lit(0)).cast("int")
    thousandths = concat(sign, lit("0"), rpad(digits, num_digits, "0"), lit("e-3"))
    return thousandths.try_cast(QUANTITY_TYPE), substr(digits, num_digits + 1)


def legacy_cut(cell: Column) -> Column:
    """Truncate a quantity cell as the legacy importer did.

    It kept three characters past the decimal point, or the first three if there was no point,
    so ``1234`` was read as 123.
    """
    return left(cell, instr(trim_text(cell), ".") + 3)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def cast_to_total(value: Column | str) -> Column:
    """Widen a weight to ``TOTAL_TYPE``, treating null as 0."""
    return zero_if_null(value).cast(TOTAL_TYPE)


def total(value: Column | str) -> Column:
    """Return an exact sum aggregate that yields 0 when there are no values."""
    return cast_to_total(F.sum(value))


def sum_columns(*columns: str) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column's name."""
    return [
        expr(f"CAST(coalesce(sum({name}), 0) AS {TOTAL_TYPE}) AS {name}")
        for name in columns
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def format_kg(value: Column | str) -> Column:
    """Format a weight with exactly three decimals and no thousands separator."""
    return cast_to_total(value).cast("string")
