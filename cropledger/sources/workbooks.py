"""Decode workbooks into sheet rows on the executors, one file at a time per task."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from cropledger.sources import decoders
from cropledger.sources.decoders import Cell, Decoder, Sheets, decode_any

# Pickle these two small modules by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODED_COLUMNS = "sheet_name string, row_no int, cells array<string>, error string"
_ROWS_PER_BATCH = 20_000


def format_cell(cell: Cell) -> str:
    """Format a cell value as a string.

    Numbers are rounded to 12 significant digits to remove floating-point error before quantities
    are truncated, so 2.9999999999999996 becomes ``3.0`` rather than 2.999.
    """
    if cell is None or isinstance(cell, str):
        return cell or ""
    if isinstance(cell, bool):
        raise TypeError("a cell holds neither a text nor a number")
    text = f"{cell:.12g}"
    return f"{text}.0" if text.lstrip("-").isdigit() else text


class _CellTextCache(dict):
    """Cache of formatted cell values, since most values repeat."""

    def __missing__(self, cell: Cell) -> str:
        text = format_cell(cell)
        # Do not cache 0 and 1: as dict keys they collide with -0.0, False and True.
        if cell not in (0, 1):
            self[cell] = text
        return text


def _flatten_sheets(
    sheets: Sheets,
) -> tuple[list[str], list[int], list[Sequence[Cell]]]:
    """Return parallel lists of sheet names, row numbers and rows. Raise on malformed sheets."""
    sheet_names = []
    row_numbers = []
    all_rows = []
    seen = set()
    for name, rows in sheets:
        if not isinstance(name, str) or name in seen:
            raise ValueError(f"the sheet name {name!r} is repeated or not a text")
        if not {type(rows), *map(type, rows)} <= {list, tuple}:
            raise TypeError(f"the sheet {name!r} is not a list of lists")
        seen.add(name)
        sheet_names += [name] * len(rows)
        row_numbers += range(len(rows))
        all_rows += rows
    return sheet_names, row_numbers, all_rows


def _build_record_batch(
    sheets: Sheets, text_cache: _CellTextCache, error: str | None = None
) -> pa.RecordBatch:
    """Build a record batch with a workbook's status row followed by all of its sheet rows."""
    sheet_names, row_numbers, rows = _flatten_sheets(sheets)
    cells = pa.array(
        list(map(text_cache.__getitem__, chain.from_iterable(rows))), pa.string()
    )
    offsets = pa.array([0, 0, *accumulate(map(len, rows))], pa.int32())
    return pa.record_batch(
        {
            "sheet_name": pa.array([None, *sheet_names], pa.string()),
            "row_no": pa.array([None, *row_numbers], pa.int32()),
            "cells": pa.ListArray.from_arrays(offsets, cells),
            "error": pa.repeat(pa.scalar(error, pa.string()), len(rows) + 1),
        }
    )


def _decode_file(
    content: bytes, decoder: Decoder, text_cache: _CellTextCache
) -> pa.RecordBatch:
    try:
        return _build_record_batch(decoder(content), text_cache)
    except (ImportError, MemoryError):
        # These are executor failures and must not cause a valid file to be quarantined.
        raise
    except Exception as error:
        message = f"{type(error).__name__}: {error}".encode(errors="replace").decode()
        return _build_record_batch([], text_cache, message)


def _prepend_file_columns(
    files: pa.RecordBatch, decoded: dict[int, pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prepend each file's columns to its decoded rows, yielding batches with a capped row count."""
    file_indices = pa.concat_arrays(
        [pa.repeat(index, len(rows)) for index, rows in decoded.items()]
    )
    rows = pa.concat_batches(list(decoded.values()))
    column_names = files.schema.names + rows.schema.names
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        yield pa.record_batch(
            files.take(file_indices[chunk]).columns + rows[chunk].columns,
            names=column_names,
        )


def _decode_partition(
    batches: Iterator[pa.RecordBatch], decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.drop_columns("content")
        pending = {}
        pending_row_count = 0
        text_cache = _CellTextCache()
        for index, content in enumerate(batch["content"]):
            pending[index] = _decode_file(content.as_py(), decoder, text_cache)
            pending_row_count += len(pending[index])
            if pending_row_count >= _ROWS_PER_BATCH or index == len(batch) - 1:
                yield from _prepend_file_columns(files, pending)
                pending = {}
                pending_row_count = 0
                text_cache = _CellTextCache()


def decode_files(files_df: DataFrame, decoder: Decoder = decode_any) -> DataFrame:
    """Decode each file's ``content`` into sheet rows, repeating the other columns on every row.

    Each file also yields one status row with a null ``sheet_name``, so a single pass distinguishes
    empty workbooks from unreadable ones. An unreadable file yields only its status row.
    """
    schema = StructType(
        [*files_df.drop("content").schema, *StructType.fromDDL(_DECODED_COLUMNS)]
    )
    return files_df.mapInArrow(partial(_decode_partition, decoder=decoder), schema)


def is_status_row() -> Column:
    """Return a predicate that matches the per-file status rows in ``decode_files`` output."""
    return isnull("sheet_name")


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return only the sheet rows from ``decode_files`` output."""
    return decoded_df.filter(~is_status_row()).drop("error")


def get_decode_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one status row per file; ``error`` is null if decoding succeeded."""
    return decoded_df.filter(is_status_row()).drop("sheet_name", "row_no", "cells")
