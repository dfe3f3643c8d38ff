"""List and read files on the executors.

Locations are absolute, unescaped and include their scheme, as Hadoop formats them. Spark's built-in
file sources would skip empty files and paths with a component starting with a dot or an underscore.
"""

from __future__ import annotations

import os
import re
import stat
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this small module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_COLUMNS = "path string, modified_ms bigint, size_bytes bigint, is_folder boolean"

_ARROW_SCHEMES = {"s3a": "s3"}
_CONTENT_BYTES_PER_BATCH = 8 << 20
_ENTRIES_PER_BATCH = 5_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": "string",
        "modified_ms": "int64",
        "size_bytes": "int64",
        "is_folder": "bool",
    }
)

# One row of ENTRY_COLUMNS. All fields except the path are None until the metadata is fetched.
_Entry = tuple[str, int | None, int | None, bool | None]


class _FileSystemCache(dict):
    """Per-task cache that connects once to each file system, keyed by scheme and authority."""

    def __missing__(self, base_uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, authority = base_uri.partition(":")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
        return self.setdefault(base_uri, fs.FileSystem.from_uri(uri))

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        base_uri = re.match(r"[^:]+:(//[^/]*)?", location)[0]
        filesystem, root = self[base_uri]
        return filesystem, root.rstrip("/") + location.removeprefix(base_uri)


def _batch_entries(entries: Iterable[_Entry | None]) -> Iterator[pa.RecordBatch]:
    non_null_entries = filter(None, entries)
    while chunk := list(islice(non_null_entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _stat_entry(location: str, mounted_path: bytes) -> _Entry | None:
    """Stat an entry. Return ``None`` if it no longer exists or is not a regular file or folder."""
    try:
        status = os.stat(mounted_path)
    except FileNotFoundError:
        return None
    is_folder = stat.S_ISDIR(status.st_mode)
    if not is_folder and not stat.S_ISREG(status.st_mode):
        return None
    return location, status.st_mtime_ns // 1_000_000, status.st_size, is_folder


def _list_mounted_entries(folder: str, fs_path: str) -> Iterator[_Entry | None]:
    """Lazily list a mounted folder, yielding paths without metadata.

    Metadata for non-UTF-8 names is fetched immediately, as the decoded path cannot be resolved later.
    """
    try:
        dir_entries = os.scandir(fs_path.encode())
    except FileNotFoundError:
        return
    with dir_entries:
        for entry in dir_entries:
            name = entry.name.decode(errors="replace")
            if name.encode() == entry.name:
                yield f"{folder}/{name}", None, None, None
            else:
                yield _stat_entry(f"{folder}/{name}", entry.path)


def _list_remote_entries(
    folder: str, fs_path: str, filesystem: fs.FileSystem
) -> Iterator[_Entry]:
    """List a remote folder. PyArrow fetches the whole listing at once, including metadata."""
    for entry in filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True)
    ):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            modified_ms = (entry.mtime_ns or 0) // 1_000_000
            yield f"{folder}/{entry.base_name}", modified_ms, entry.size or 0, not entry.is_file


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``path`` as ``ENTRY_COLUMNS`` batches for ``examine``."""
    filesystems = _FileSystemCache()

    def list_entries(folder: str) -> Iterator[_Entry | None]:
        filesystem, fs_path = filesystems.resolve(folder)
        if isinstance(filesystem, fs.LocalFileSystem):
            return _list_mounted_entries(folder.rstrip("/"), fs_path)
        return _list_remote_entries(folder.rstrip("/"), fs_path, filesystem)

    folders = (path for batch in batches for path in batch["path"].to_pylist())
    return _batch_entries(entry for folder in folders for entry in list_entries(folder))


def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the modification time, size and type of entries that were listed without metadata."""
    filesystems = _FileSystemCache()

    def fill_metadata(entry: _Entry) -> _Entry | None:
        if entry[1] is not None:
            return entry
        return _stat_entry(entry[0], filesystems.resolve(entry[0])[1].encode())

    return _batch_entries(
        fill_metadata(e) for batch in batches for e in zip(*batch.to_pydict().values())
    )


def _read_content(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read a file. Return empty bytes if it was deleted after listing, so the task can continue."""
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall()
    except FileNotFoundError:
        return b""


def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``content`` column read from each ``path``, yielding batches of a few megabytes."""
    filesystems = _FileSystemCache()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(_read_content(*filesystems.resolve(path)))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or rows_read == len(batch):
                chunk = batch[rows_read - len(contents) : rows_read]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
