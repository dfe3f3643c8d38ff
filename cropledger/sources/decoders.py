"""Decoders that parse the bytes of a workbook into sheets. They run on the executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

Cell = str | float | None
Sheets = Iterable[tuple[str, Sequence[Sequence[Cell]]]]

# A decoder returns (sheet name, rows) pairs and raises if the content is not a valid workbook.
Decoder = Callable[[bytes], Sheets]

# Magic bytes at the start of every binary Office (OLE2) document.
XLS_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


def decode_json(content: bytes) -> Sheets:
    """Decode a UTF-8 dump of the form ``{"sheets": [{"name": ..., "rows": [[...]]}]}``."""
    workbook = json.loads(
        content.decode("utf-8"), parse_int=float, parse_constant=_reject_json_constant
    )
    if not isinstance(workbook["sheets"], list):
        raise TypeError("sheets is not a list")
    return [(sheet["name"], sheet["rows"]) for sheet in workbook["sheets"]]


def decode_xls(content: bytes) -> Sheets:
    """Decode a binary Excel 97-2003 workbook. Requires ``xlrd`` on the executors."""
    try:
        import xlrd
    except ImportError as error:
        raise ImportError(
            "binary workbooks need xlrd: install cropledger[xls]"
        ) from error
    with xlrd.open_workbook(file_contents=content) as workbook:
        return [
            (sheet.name, [sheet.row_values(row_no) for row_no in range(sheet.nrows)])
            for sheet in workbook.sheets()
        ]


def decode_any(content: bytes) -> Sheets:
    """Decode a binary workbook or a JSON dump, detecting the format from the file signature."""
    is_binary = content.startswith(XLS_SIGNATURE)
    return decode_xls(content) if is_binary else decode_json(content)
