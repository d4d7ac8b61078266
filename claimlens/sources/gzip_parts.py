"""One gzip file that many tasks write and read.

A gzip file may consist of several members, one after the other, and unpacks to all their texts
joined. Every member here names its size in its header, so the places of all members are found
without unpacking them, and each task writes or reads its own.
"""

from __future__ import annotations

import gzip
import os
import struct
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimlens.session import shared_dir

# Header of a member with one extra field, "CL": the member's size with its header.
HEADER = struct.Struct("<4s6sH2sHQ")
PLAIN_HEADER, WITH_FIELD = b"\x1f\x8b\x08\x00", b"\x1f\x8b\x08\x04"
EMPTY_SIZE = len(gzip.compress(b""))


def mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it, or None if it lies in a store that only Spark reads and writes."""
    scheme = (urlparse(path) if "://" in path or path.startswith("file:") else urlparse(shared_dir(spark))).scheme
    return (unquote(urlparse(path).path) if path.startswith("file:") else path) if scheme in ("", "file") else None


def _member(packed: bytes, size: int) -> bytes:
    """The header for a member of ``size`` bytes whose plain header, of ten bytes, is the start of ``packed``."""
    if packed[:4] != PLAIN_HEADER:
        raise ValueError("not a gzip file with a plain header")
    return HEADER.pack(WITH_FIELD, packed[4:10], 12, b"CL", 8, size + HEADER.size - 10)


def each_in_a_task(spark: SparkSession, items: list, work: Callable[[object], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``work`` makes of every item, each item in a task of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield from work(items[i])

    return spark.range(0, len(items), 1, max(len(items), 1)).mapInArrow(run, schema)


def join_parts(spark: SparkSession, first: str, parts: str, target: str) -> None:
    """Make the gzip file ``target`` of the text ``first`` and the gzip files in the folder ``parts``, in order of their names.

    Every task copies one part to its place in the file, which gets its name when it is whole.
    """
    head = gzip.compress(first.encode(), mtime=0)
    end, places = len(head) + HEADER.size - 10, []
    for part in sorted((p for p in os.scandir(parts) if p.name.startswith("part-")), key=lambda p: p.name):
        if (size := part.stat().st_size) > EMPTY_SIZE:
            places.append((part.path, end, size))
            end += size + HEADER.size - 10
    unfinished = f"{os.path.dirname(target)}/_{os.path.basename(target)}"
    with open(unfinished, "xb") as file:
        file.write(_member(head, len(head)) + head[10:])

    def copy(place: tuple[str, int, int]) -> Iterator[pa.RecordBatch]:
        path, start, size = place
        with open(path, "rb") as part, open(unfinished, "r+b") as file:
            file.seek(start)
            file.write(_member(part.read(10), size))
            while piece := part.read(1 << 20):
                file.write(piece)
        yield pa.record_batch({"copied": pa.array([size], pa.int64())})

    each_in_a_task(spark, places, copy, "copied long").write.format("noop").mode("overwrite").save()
    if os.path.getsize(unfinished) != end:
        raise OSError(f"{unfinished} is not whole: tasks and driver must share its folder")
    os.rename(unfinished, target)


def members(path: str) -> list[tuple[str, int, int]] | None:
    """Path, start and size of every member of a gzip file; None if they don't name their sizes."""
    found, start, end = [], 0, os.path.getsize(path)
    with open(path, "rb") as file:
        while start < end:
            file.seek(start)
            header = file.read(HEADER.size)
            if len(header) < HEADER.size or header[:4] != WITH_FIELD or header[12:14] != b"CL":
                return None
            size = HEADER.unpack(header)[-1]
            found.append((path, start, size))
            start += size
    return found


def open_member(member: tuple[str, int, int]) -> pa.NativeFile:
    """The unpacked text of one member as a stream."""
    path, start, size = member
    return pa.CompressedInputStream(pa.OSFile(path).get_stream(start, size), "gzip")
