"""Reading text columns of Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Bytes of text turned into Python objects at a time; one longer text forms a piece alone.
PIECE_BYTES = 1 << 21


def text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """A text column in order, in slices of about ``size`` bytes; null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def text_pieces(texts: pa.Array) -> Iterator[list[bytes]]:
    """The UTF-8 texts of a column in order, in lists of about PIECE_BYTES; null reads as empty."""
    for part in text_slices(texts, PIECE_BYTES):
        yield part.to_pylist()


def list_array(values: np.ndarray, lengths: list[int] | np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per row from all rows' values in a single array."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def packed(values: np.ndarray) -> bytes:
    """A long array of numbers for a binary column: its bytes by significance, compressed."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` turned into ``data``."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
