"""Type conversions that detect and report data loss.

A plain cast silently rounds 12.9999 to 13 and truncates 2.5 to 2. Here a conversion counts as
lossless only if the value round-trips, and excess decimals are truncated as in ``parse_quantity``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, floor, isnan, lit, when
from pyspark.sql.types import DataType, DecimalType, NumericType

from cropledger.functions.quantities import truncate_to_thousandths, is_number
from cropledger.tables import QUANTITY_TYPE

TOO_PRECISE = "too_fine"
TOO_LARGE = "too_large"
UNCONVERTIBLE = "unconvertible"

# One digit wider than the quantity type, so that rounding up the largest value cannot overflow.
_ROUNDED_TYPE = "decimal(19,3)"
_WHOLE_DIGITS, _DECIMALS = 15, 3


class ConversionResult(NamedTuple):
    """The converted ``value`` and a ``problem`` code, which is null for a lossless conversion."""

    value: Column
    problem: Column


def convert(value: Column, source_type: DataType, target_type: str) -> ConversionResult:
    """Convert a value from ``source_type`` to ``target_type``, preserving nulls.

    A quantity with more than three decimals is flagged ``too_fine`` and truncated toward zero. A
    magnitude of 1e15 or more is ``too_large``, and any other lossy conversion is ``unconvertible``;
    both are stored as null.
    """
    if target_type != QUANTITY_TYPE:
        converted = value.try_cast(target_type)
        is_lossless = converted.try_cast(source_type).eqNullSafe(value)
        return ConversionResult(
            when(is_lossless, converted), when(~is_lossless, UNCONVERTIBLE)
        )
    if isinstance(source_type, DecimalType):
        return _quantity_from_decimal(value, source_type)
    if isinstance(source_type, NumericType):
        return _quantity_from_number(value, source_type)
    return _quantity_from_text(value.cast("string"))


def _quantity_from_decimal(
    number: Column, source_type: DecimalType
) -> ConversionResult:
    """Convert a decimal, checking its range first to avoid the cost of an overflow exception."""
    truncated, in_range = number, lit(True)
    if source_type.scale > _DECIMALS:
        is_negative = number < lit(0).cast(source_type)
        truncated = when(is_negative, ceil(number, _DECIMALS)).otherwise(
            floor(number, _DECIMALS)
        )
    if source_type.precision - source_type.scale > _WHOLE_DIGITS:
        low, high = (
            lit(sign * 10**_WHOLE_DIGITS).cast(source_type) for sign in (-1, 1)
        )
        in_range = (number > low) & (number < high)
    problem = (
        when(number.isNull(), None)
        .when(~in_range, TOO_LARGE)
        .when(truncated.cast(source_type) != number, TOO_PRECISE)
    )
    return ConversionResult(when(in_range, truncated.cast(QUANTITY_TYPE)), problem)


def _quantity_from_number(number: Column, source_type: DataType) -> ConversionResult:
    rounded = number.try_cast(_ROUNDED_TYPE)
    round_tripped = rounded.try_cast(source_type)
    is_positive = number > lit(0).cast(source_type)
    is_toward_zero = when(is_positive, round_tripped <= number).otherwise(
        round_tripped >= number
    )
    correction = when(is_positive, expr("0.001")).otherwise(expr("-0.001"))
    quantity = (
        when(is_toward_zero, rounded)
        .otherwise(rounded - correction)
        .try_cast(QUANTITY_TYPE)
    )
    problem = (
        when(
            number.try_cast(QUANTITY_TYPE).try_cast(source_type).eqNullSafe(number),
            None,
        )
        .when(isnan(number), UNCONVERTIBLE)
        .when(quantity.isNull(), TOO_LARGE)
        .otherwise(TOO_PRECISE)
    )
    return ConversionResult(quantity, problem)


def _quantity_from_text(text: Column) -> ConversionResult:
    """Convert a string, detecting loss from its digits since ``12.5`` round-trips as ``12.500``."""
    quantity, dropped_digits = truncate_to_thousandths(text)
    problem = (
        when(text.isNull(), None)
        .when(~is_number(text), UNCONVERTIBLE)
        .when(quantity.isNull(), TOO_LARGE)
        .when(dropped_digits.rlike("[1-9]"), TOO_PRECISE)
    )
    return ConversionResult(when(is_number(text), quantity), problem)
