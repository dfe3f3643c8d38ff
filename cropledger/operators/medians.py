"""Compute exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor

from cropledger.execution import join_group_aggregate


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a histogram with the ``frequency`` of each ``value`` of ``column`` per group."""
    return df.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("frequency")
    )


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], band_width: int
) -> DataFrame:
    """Compute each group's ``size``, ``lower_median`` and ``upper_median`` (equal for odd sizes).

    No task sorts an entire group. Values are first bucketed into bands of ``band_width``.
    Cumulative counts identify the bands that contain the medians, and only the values in those
    bands are sorted.
    """
    banded = histogram.withColumn(
        "band", floor(col("value") / band_width).cast("bigint")
    )
    group_window = Window.partitionBy(*keys)
    cumulative_band_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    median_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("frequency").alias("in_band"))
        .withColumns(
            {
                "size": F.sum("in_band").over(group_window),
                "below": F.sum("in_band").over(cumulative_band_window) - col("in_band"),
            }
        )
        .filter("2 * below <= size AND size <= 2 * (below + in_band)")
    )
    cumulative_value_window = (
        Window.partitionBy(*keys, "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_group_aggregate(banded, median_bands, [*keys, "band"])
        .withColumn(
            "position", col("below") + F.sum("frequency").over(cumulative_value_window)
        )
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            expr("min(value) FILTER (WHERE 2 * position >= size) AS lower_median"),
            expr("min(value) FILTER (WHERE 2 * position > size) AS upper_median"),
        )
    )
