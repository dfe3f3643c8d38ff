"""Spark execution helpers: size-checked broadcasts, skew handling, repartitioning and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    octet_length,
)

# Broadcast size limits: one for compressed source files, one for measured (uncompressed) values.
BROADCAST_LIMIT_BYTES = 4 << 20
WEIGHED_LIMIT_BYTES = 16 << 20
_BYTES_PER_FIELD = 16
_BLOOM_FILTER_WORDS = WEIGHED_LIMIT_BYTES // (2 * _BYTES_PER_FIELD)

# Spark gives a scan task at least 4 MB even when cores are idle, but compressed workbooks are
# expensive enough to parse that a much smaller partition justifies its own task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 256 << 10

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
_MAX_JIT_METHOD_BYTES = 8000
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` without a job; very large if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_source_small(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` are known to be small enough to broadcast."""
    return estimate_source_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_source_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the source tables of ``df`` are known to be small.

    Otherwise Spark plans a shuffle join, which adaptive query execution (AQE) may still revise.
    """
    return broadcast(df) if is_source_small(df) else df


def is_measured_small(df: DataFrame) -> bool:
    """Measure ``df`` with one job and return whether it is small enough to broadcast."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    row_bytes = octet_length(concat_ws("", *string_columns)) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= WEIGHED_LIMIT_BYTES


def broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` with one job; hint a broadcast join if it is small, else a sort-merge join.

    By default Spark decides from file size. Parquet compresses repeated ids so well that millions
    of keys would look like a small table and be collected to the driver.
    """
    return broadcast(df) if is_measured_small(df) else df.hint("merge")


def distinct_before_join(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows so that a later semi or anti join on ``key`` shuffles only distinct ones.

    Spark would push the join below a plain ``distinct`` whenever the other side's files look
    small, even for a sort-merge join, which would then sort every row.
    """
    return with_column_no_pushdown(rows.distinct(), key, col(key))


def prefilter_by_key_bitmap(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives, to shrink a shuffle.

    Only a bitmap of the key hashes is broadcast. Its size is bounded regardless of the key count.
    """
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {_BLOOM_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(bit_mask).alias("bitmap_bits")
    )
    is_bit_set = (word_index == col("bitmap_word")) & (
        bit_mask.bitwiseAND(col("bitmap_bits")) != 0
    )
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def join_group_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a per-group aggregate back to its rows so that AQE can split skewed groups.

    A plain join would reuse the aggregate's partitioning, and AQE splits skewed partitions only
    when both sides are freshly shuffled. Adding the hash of the keys as an extra join key forces
    that shuffle, at the cost of moving one row per group.
    """
    key_hash = F.hash(*join_keys)
    return (
        rows.withColumn("key_hash", key_hash)
        .join(
            aggregate_df.withColumn("key_hash", key_hash), [*join_keys, "key_hash"], how
        )
        .drop("key_hash")
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition rows across cores before expensive work if their scan is too small to split."""
    source_bytes = estimate_source_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    scan_tasks = source_bytes // _MIN_SPLIT_BYTES + 1
    target_tasks = min(cores, source_bytes // _MIN_REPARTITION_BYTES)
    return rows.repartition(target_tasks) if target_tasks >= 2 * scan_tasks else rows


def repartition_by_row_count(
    rows: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition by ``key``, sizing partitions by row count unless the source is small.

    AQE sizes partitions by compressed bytes and would give one task millions of similar rows.
    """
    if is_source_small(rows):
        return rows.repartition(key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, rows.count() // rows_per_task + 1), key)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing pushdown of later filters on it.

    Spark pushes a filter below a projection by re-evaluating the column's expression. It does
    not do so for a generator, even one that yields exactly one row.
    """
    return rows.withColumn(name, explode(array(value)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def in_small_methods(spark: SparkSession) -> Iterator[None]:
    """Within the block, skip whole-stage codegen where a method would be too large to JIT-compile.

    About forty columns are enough to reach that size. Only the block that lowered the session's
    limit restores it, so blocks may nest and overlap.
    """
    previous_limit = int(spark.conf.get(_HUGE_METHOD_LIMIT_KEY))
    if previous_limit <= _MAX_JIT_METHOD_BYTES:
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, previous_limit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run Spark actions concurrently and return their results; wait for all before raising."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]
