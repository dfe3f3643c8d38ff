"""A sort-merge range join that finds all stored prefixes of each key.

Keys that share a prefix form one interval in sort order, and any two such intervals are either
nested or disjoint. A sweep line over the sorted endpoints and keys therefore only needs a stack:
an interval start pushes, an interval end pops, and a key matches everything on the stack.

The key space is range-partitioned into cells that are swept independently, and each interval is
replicated to every cell it overlaps. Keys are salted so that a hot key does not skew a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    last,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cropledger.llm.frames import collection_literal, get_shuffle_partitions

# Positions are hex-encoded keys, which preserves sort order and frees these letters as sentinels.
_BEFORE_SALT, _INTERVAL_END = "x", "y"

_CELLS_PER_PARTITION = 4
_SAMPLES_PER_CELL = 16


def _compute_cell_boundaries(positions: DataFrame) -> list[str]:
    """Sample boundaries for roughly equal-sized cells. They affect load balance, not the result."""
    n_cells = _CELLS_PER_PARTITION * get_shuffle_partitions(positions.sparkSession)
    fraction = min(1.0, n_cells * _SAMPLES_PER_CELL / max(positions.count(), 1))
    sample = sorted(row[0] for row in positions.sample(fraction, seed=0).collect())
    stride = max(len(sample) // n_cells, 1)
    return sample[stride::stride]


def _find_cell_index(position: Column, boundaries: list[str]) -> Column:
    """Count the boundaries at or before ``position`` using binary search."""
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    sorted_boundaries = collection_literal(boundaries, "array<string>")

    def advance(cell: Column, stride: Column) -> Column:
        should_advance = get(sorted_boundaries, cell + stride - 1) <= position
        return when(should_advance, cell + stride).otherwise(cell)

    return aggregate(collection_literal(strides, "array<int>"), lit(0), advance)


def _build_interval_events(intervals: DataFrame, boundaries: list[str]) -> DataFrame:
    cells = sequence(
        _find_cell_index(col("start"), boundaries),
        _find_cell_index(col("stop"), boundaries),
    )
    return intervals.withColumn("cell", explode(cells)).selectExpr(
        "cell", "value", "stack(2, start, 1, stop, -1) AS (position, step)"
    )


def _cumulative_window() -> Window:
    return (
        Window.partitionBy("cell")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_depth(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "depth", F.sum("step").over(_cumulative_window()).cast("int")
    )


def match_prefixes(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Add a ``matches`` column with the values of all prefixes of ``key``, shortest prefix first.

    ``prefixes`` must have a unique, non-empty ``prefix`` column and a ``value`` column of any type.
    A null key matches nothing.
    """
    intervals = prefixes.select(
        F.hex("prefix").alias("start"),
        concat(F.hex("prefix"), lit(_INTERVAL_END)).alias("stop"),
        "value",
    )
    # Characters past the longest prefix cannot affect a match, so truncate keys before sorting.
    max_prefix_length = prefixes.agg(F.max(length("prefix"))).first()[0] or 0
    truncated_key = F.hex(substring(coalesce(key, lit("")), 1, max_prefix_length))
    position = concat(truncated_key, lit(_BEFORE_SALT), F.hex(xxhash64(*df.columns)))
    probes = df.select(struct("*").alias("row"), position.alias("position"))

    boundaries = _compute_cell_boundaries(
        probes.select("position").union(intervals.select("start"))
    )
    interval_events = _build_interval_events(intervals, boundaries)
    max_depth = _with_depth(interval_events).agg(F.max("depth")).first()[0] or 1
    pushed_values = (
        when((col("step") == 1) & (col("depth") == level), col("value"))
        for level in range(1, max_depth + 1)
    )
    stack = array(
        *(
            last(value, ignorenulls=True).over(_cumulative_window())
            for value in pushed_values
        )
    )
    probes = probes.withColumns(
        {"cell": _find_cell_index(col("position"), boundaries), "step": lit(0)}
    )
    return (
        _with_depth(probes.unionByName(interval_events, allowMissingColumns=True))
        .withColumn("matches", F.slice(stack, 1, col("depth")))
        .filter("step = 0")
        .select("row.*", "matches")
    )
