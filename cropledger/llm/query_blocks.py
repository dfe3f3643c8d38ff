"""Split a set of queries into size-bounded blocks for the tasks that scan a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from cropledger.sources.scratch import staged_with_figures

_BUCKETS_PER_BLOCK = 16


def iter_query_blocks(
    queries: DataFrame, size: Column, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks that together contain each query exactly once. Empty input yields no blocks.

    Rows are hashed into buckets of about 1/16 of a block. Buckets are grouped into blocks by their
    total ``size``, so a block only exceeds ``block_bytes`` if a single bucket does.
    """
    hashed_df = queries.select(
        struct("*").alias("query"),
        size.cast("bigint").alias("size"),
        xxhash64(monotonically_increasing_id()).alias("draw"),
    )
    with staged_with_figures(hashed_df, total=F.sum("size")) as (staged_df, metrics):
        n_buckets = (metrics.total or 0) * _BUCKETS_PER_BLOCK // block_bytes + 1
        staged_df = staged_df.withColumn("lot", pmod("draw", lit(n_buckets)))
        blocks, remaining_bytes = [], -1
        for bucket_id, bucket_bytes in (
            staged_df.groupBy("lot").agg(F.sum("size")).collect()
        ):
            if bucket_bytes > remaining_bytes:
                blocks.append([])
                remaining_bytes = block_bytes
            blocks[-1].append(bucket_id)
            remaining_bytes -= bucket_bytes
        for bucket_ids in blocks:
            block = (
                staged_df.filter(col("lot").isin(bucket_ids))
                .select("query.*")
                .toArrow()
            )
            yield pa.concat_batches(block.to_batches())
