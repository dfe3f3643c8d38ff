"""Helpers for processing Arrow text batches in chunks sized independently of the session config."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 10

# Each vectored read thread retains a direct buffer the size of a whole column chunk.
LOW_MEMORY_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}
# Several copies of an Arrow batch are held in memory, and each can reach 64 MB by default.
_LOW_MEMORY_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    **LOW_MEMORY_READ_OPTIONS,
}


@contextmanager
def lean_buffers(spark: SparkSession) -> Iterator[None]:
    """Limit the off-heap memory used by long texts for actions run inside the ``with`` block.

    Settings already present on the session are not overridden, and the config is restored on exit.
    """
    session_conf = spark.conf.getAll
    unset_keys = [
        key
        for key in _LOW_MEMORY_CONF
        if not {key, f"spark.hadoop.{key}"} & session_conf.keys()
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _LOW_MEMORY_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total count."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within consecutive groups of the given sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def top_k_per_group(
    groups: np.ndarray, sort_keys: Sequence[np.ndarray], k: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each group's first ``k`` rows by ascending ``sort_keys``."""
    sorted_indices = np.lexsort((*reversed(sort_keys), groups))
    ranks = ranks_within_groups(np.unique(groups, return_counts=True)[1])
    in_top_k = ranks < np.broadcast_to(k, groups.shape)[sorted_indices]
    return sorted_indices[in_top_k], ranks[in_top_k]


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices within ``max_size`` and ``max_rows``. Oversized rows get their own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    *texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Apply ``slice_by_size`` to equal-length text columns, using their total bytes per row."""
    sizes = sum(pc.binary_length(text).fill_null(0).to_numpy() for text in texts)
    return slice_by_size(sizes, max_bytes, max_rows)


def map_chunks(
    func: Callable[..., pa.Array], return_type: str, *text_cols: Column | str
) -> Column:
    """Apply ``func`` to the text columns chunk by chunk in an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice].fill_null("") for column in columns]
            for row_slice in iter_text_chunks(*columns)
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return arrow_udf(apply_to_chunks, return_type)(*map(make_valid_utf8, text_cols))
