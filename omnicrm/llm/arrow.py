"""Moving text between Spark's Arrow batches and numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def separating(kept: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns every ASCII character
    into a space unless it is, once lower-cased, among ``kept``."""
    return bytes(c if c >= 128 or c in kept else 32 for c in LOWER)


#: Tables for :func:`split_words`: words end at white space, or at all that is no letter or digit.
AT_SPACES = LOWER
AT_SIGNS = separating(b"0123456789abcdefghijklmnopqrstuvwxyz")


def texts(batch: pa.RecordBatch | pa.Table, column: str) -> list[bytes]:
    """The column's strings as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in batch.column(column).cast(pa.large_binary()).to_pylist()]


def lists(offsets, values, kind: pa.DataType) -> pa.Array:
    """A list column from one flat array and where each row's part starts and ends."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def release_memory() -> None:
    """Hand memory that is free, but held in reserve, back to the system.

    A Python worker stays for the next stage, while other tasks need the room.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of about ``most_bytes`` of text; a longer text is a block of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, filled = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if filled and filled + size > most_bytes:
                yield batch.slice(start, row - start)
                start, filled = row, 0
            filled += size
        if start < len(batch):
            yield batch.slice(start)
        release_memory()


@dataclass
class Words:
    """The words of a block of texts: ``codes`` index ``vocabulary``, text by text,
    and ``counts`` has the number of words of each text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(column: pa.Array, table: bytes) -> Words:
    """Split texts into lower-cased words by a translation table; null has none."""
    text = pc.fill_null(column, "").cast(pa.large_string())
    text = pa.concat_arrays([text])  # no longer a slice of a larger buffer
    _, offsets, data = text.buffers()
    clean = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    found = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(text), offsets, clean))
    words, ends = found.flatten(), found.offsets.to_numpy()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])[ends - ends[0]]
    encoded = words.filter(pa.array(filled)).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), np.diff(before), encoded.dictionary)
