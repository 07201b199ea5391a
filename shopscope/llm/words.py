"""Texts of an Arrow batch as bytes, and their words as numbers, for all texts at once.

The Python stages of this package look at whole texts but never loop over
characters: a batch's texts lie next to each other in one buffer, a table says
between which kinds of bytes a word may end, and numpy does the rest.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # text looked at together; bounds a Python worker's memory


def worker_store() -> dict:
    """A dict that lives as long as the Python worker, shared by the tasks it runs.

    This package's functions reach executors by value, so their own globals are
    new in every task.
    """
    return sys.modules.setdefault("shopscope_worker", types.ModuleType("shopscope_worker")).__dict__


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES, rows: int = 10_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batch`` of at most ``rows`` rows, with at most ``most`` bytes of text or a single row.

    With each part come the bytes of its texts and the ``rows + 1`` bounds
    between them. A null text has no bytes.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = min(row + rows, max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1))
        yield batch.slice(row, end - row), data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row]
        row = end


def segments(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces into which the texts fall.

    ``kind`` gives each byte value a small number; ``cut[a, b]`` says whether a
    piece ends between a byte of kind ``a`` and one of kind ``b``. Texts never
    share a piece.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kinds = kind[data]
    at = np.empty(len(data), bool)
    at[0] = True
    at[1:] = cut.ravel()[kinds[:-1] * np.uint8(len(cut)) + kinds[1:]]
    at[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(at)
    return starts, np.append(starts[1:], len(data))


def word_table(pattern: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(pattern, np.uint8)] = 1
    return table


def words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and the rows + 1 bounds between the texts' words."""
    starts, ends = segments(data, bounds, in_word, np.array([[0, 1], [1, 0]], bool))
    kept = in_word[data[starts]] == 1
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each piece ``data[start:end]``, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows, at = slice(None), starts
    while True:
        value = eight[at]
        short = left < 8
        value[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        mixed = (out[rows] ^ value) * np.uint64(0xD6E8FEB86659FD93)
        out[rows] = mixed ^ (mixed >> np.uint64(32))
        more = np.flatnonzero(left > 8)
        if not len(more):
            return out * np.uint64(0x9E3779B97F4A7C15)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run of ``counts`` items, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class Vocabulary:
    """Token ids of the words seen so far, so that each distinct word is encoded once.

    Words are found by a 64-bit hash: two different words among a million take
    each other's place with a chance under one in ten million. Beyond ``most``
    words it starts anew, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 2_000_000) -> None:
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each piece, its place in ``self.starts`` and ``self.counts``."""
        codes, keys = pd.factorize(word_hashes(data, starts, ends))
        if len(self.keys) + len(keys) > self.most:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            first = np.empty(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            first = first[~known]
            raw = data.tobytes()
            found = self.encode([raw[s:e].decode() for s, e in zip(starts[first].tolist(), ends[first].tolist())])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(counts.sum())))
            order = np.argsort(keys[~known])
            new = len(self.counts) - len(found) + order
            place = np.searchsorted(self.keys, keys[~known][order])
            self.keys, self.slots = np.insert(self.keys, place, keys[~known][order]), np.insert(self.slots, place, new)
            at = np.searchsorted(self.keys, keys)
        return self.slots[at][codes]
