"""Replay stored tables through a streaming job to backfill its store."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cropledger.execution import run_concurrently
from cropledger.sources.scratch import temporary_folder
from cropledger.streaming.runner import read_parquet_stream
from cropledger.tables import Table

_ARRIVAL_SAMPLE_SIZE = 1000


def _assign_batch_index(
    df: DataFrame, arrival_keys: Sequence[Column], num_batches: int
) -> Column:
    """Return each row's zero-based batch index, splitting the keys into roughly equal ranges."""
    keys = [key.alias(f"key_{index}") for index, key in enumerate(arrival_keys)]
    keys_df = df.select(keys).distinct()
    sample_df = keys_df.orderBy(xxhash64(*keys_df.columns)).limit(_ARRIVAL_SAMPLE_SIZE)
    sample = sample_df.orderBy(keys_df.columns).collect()
    boundaries = (
        [sample[len(sample) * n // num_batches] for n in range(1, num_batches)]
        if sample
        else []
    )
    batch_index = lit(0)
    for boundary in boundaries:
        lower_bound = (
            lit(boundary[name]).cast(dtype).alias(name)
            for name, dtype in keys_df.dtypes
        )
        batch_index += (struct(*keys) >= struct(*lower_bound)).cast("int")
    return batch_index


def replay(
    inputs: Mapping[Table, DataFrame],
    arrival_keys: Sequence[Column],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay all rows in batches ordered by ``arrival_keys``, restarting the job for each batch.

    ``start_query`` takes one stream per input and returns a query that stops after processing all
    available data. The keys must be numeric or string columns; nulls sort first.
    """
    first_df = next(iter(inputs.values()))
    spark = first_df.sparkSession
    batch_index = _assign_batch_index(first_df, arrival_keys, num_batches)
    with temporary_folder(spark, "inbox") as input_dir:

        def write_batch(table: Table, index: int) -> None:
            inputs[table].filter(batch_index == index).write.parquet(
                f"{input_dir}/{table.name}", "append"
            )

        for index in range(num_batches):
            run_concurrently(
                spark, *(partial(write_batch, table, index) for table in inputs)
            )
            streams = (
                read_parquet_stream(spark, f"{input_dir}/{table.name}", table)
                for table in inputs
            )
            start_query(*streams).awaitTermination()
