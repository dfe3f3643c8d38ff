"""Reduce a set of dates or times to a few range predicates that scans can use for data skipping."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

_MAX_RANGES = 32


def build_range_filter(
    column: str,
    intervals: Iterable[tuple[int, int]],
    to_value: Callable[[int], Column | str],
) -> Column:
    """Build a filter that matches all the disjoint ``intervals`` and excludes the widest gaps.

    ``to_value`` converts an interval bound to a value of ``column``. With many intervals the
    narrowest gaps also match, so an exact filter must follow. Touching intervals are merged.
    """
    intervals = sorted(intervals)
    if not intervals:
        return lit(False)
    gap_indices = (
        i for i in range(1, len(intervals)) if intervals[i - 1][1] < intervals[i][0]
    )
    widest_gaps = sorted(
        gap_indices, key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )
    splits = [0, *sorted(widest_gaps[: _MAX_RANGES - 1]), len(intervals)]
    ranges = (
        (intervals[start][0], intervals[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    )
    return reduce(
        or_, (col(column).between(*map(to_value, bounds)) for bounds in ranges)
    )
