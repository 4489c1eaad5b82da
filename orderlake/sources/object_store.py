"""Executor-side file I/O: directory listing and chunked reads.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and can't split
binary files. Arrow's file systems list every file, on local disks, HDFS and cloud object stores.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_ns": pa.int64(),
    }
)

_SEARCH_STEP = 64 * 1024


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def list_folders(
    uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the given directories as ``ENTRIES``, with paths relative to ``uri``.

    At most ``budget`` directories are listed; the rest are returned for other tasks to list.
    """
    filesystem, root = open_store(uri)
    pending_dirs = deque(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    while pending_dirs and budget:
        directory, budget = pending_dirs.popleft(), budget - 1
        prefix = f"{directory}/" if directory else ""
        files = []
        selector = fs.FileSelector(f"{root}/{prefix}", allow_not_found=bool(directory))
        for info in filesystem.get_file_info(selector):
            if info.type == fs.FileType.Directory:
                pending_dirs.append(prefix + info.base_name)
            else:
                files.append(
                    (prefix + info.base_name, False, info.size or 0, info.mtime_ns)
                )
        yield from _to_record_batches(files)
    yield from _to_record_batches(
        [(directory, True, 0, 0) for directory in pending_dirs]
    )


def read_pieces(
    uri: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each (``path``, ``piece``) chunk into a ``content`` column, null if the read fails."""
    filesystem, root = open_store(uri)
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for end, row in enumerate(batch.select(["path", "piece"]).to_pylist(), 1):
            try:
                with filesystem.open_input_file(f"{root}/{row['path']}") as file:
                    chunks.append(_read_chunk(file, row["piece"], piece_bytes))
                buffered_bytes += len(chunks[-1])
            except OSError:
                chunks.append(None)
            if buffered_bytes >= piece_bytes or end == len(batch):
                content = pa.array(chunks, pa.binary())
                yield batch[end - len(chunks) : end].append_column("content", content)
                chunks, buffered_bytes = [], 0


def _to_record_batches(entries: list[tuple]) -> list[pa.RecordBatch]:
    return pa.Table.from_struct_array(
        pa.array(entries, pa.struct(ENTRIES))
    ).to_batches()


def _read_chunk(file: pa.NativeFile, index: int, piece_bytes: int) -> bytes:
    """Read a line-aligned chunk and prepend the file's header so it parses as a standalone CSV."""
    header_end, start, end = (
        _find_split_offset(file, i * piece_bytes, piece_bytes)
        for i in (0, index, index + 1)
    )
    return file.read_at(header_end, 0) + file.read_at(end - start, start)


def _find_split_offset(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the end offset of the line that contains ``offset``.

    Falls back to the next UTF-8 character boundary if the line doesn't end within ``limit`` bytes.
    """
    for start in range(offset, min(offset + limit, file.size()), _SEARCH_STEP):
        if (
            pos := file.read_at(min(_SEARCH_STEP, offset + limit - start), start).find(
                b"\n"
            )
        ) >= 0:
            return start + pos + 1
    if offset + limit >= file.size():
        return file.size()
    return offset + re.match(rb"[\x80-\xBF]*", file.read_at(3, offset)).end()
