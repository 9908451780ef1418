"""Whole columns of text as flat numpy arrays, for work inside Arrow batches.

Texts are handled as one run of UTF-8 bytes with offsets, so splitting into
words and hashing cost a few vector operations per batch instead of a Python
step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Blank, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``max_bytes`` of text (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and the n + 1 offsets of the texts; null is an empty text."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words (runs without white space) of all texts, and the n + 1 offsets of the texts' words."""
    data, offsets = text_bytes(column)
    solid = ~WHITE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (first[:-1] | np.concatenate([[True], ~solid[:-1]])[:len(data)]))
    position = np.concatenate([[0], np.cumsum(solid)])
    bounds = np.append(position[starts], position[-1]).astype(np.int64)
    flat = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[solid]))
    return flat, np.searchsorted(starts, offsets)


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash for each string that is the same in every task."""
    coded = values.dictionary_encode()
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return own[coded.indices.to_numpy(zero_copy_only=False)] if len(values) else own


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of the text that each lies in.

    A text with fewer words gives one run of all it has, an empty text none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + offsets[:-1][text]
    end = offsets[1:][text]
    value = np.zeros(len(text), np.uint64)
    for i in range(size):
        inside = start + i < end
        word = word_hashes[np.minimum(start + i, max(len(word_hashes) - 1, 0))] if len(text) else value
        value = np.where(inside, mix(value * GOLDEN + word + np.uint64(i + 1)), value)
    return value, text
