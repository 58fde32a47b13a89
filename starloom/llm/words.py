"""Words and phrases of whole text columns as flat numpy arrays of hashes.

The texts of an Arrow batch are one byte string; cutting it into words and
hashing every word takes a handful of array operations, so a task hashes tens
of megabytes a second without a Python object per word. Hashes are 64 bits and
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\t\n\x0b\x0c\r "
PIECE_BYTES = 2 << 20
_SEGMENT = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them can be used for ordering."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def byte_set(members: bytes) -> np.ndarray:
    """A table telling for each byte value whether it is one of ``members``."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


_WHITE = byte_set(WHITE_SPACE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_STEP, _INVERSE):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of ``column``, and where each text begins (one more entry than texts).

    A null text is empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take about ``limit`` bytes at most.

    A longer text makes a piece of its own, so working memory follows the longest text.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (run of bytes outside ``breaks``) of the texts of :func:`utf8`.

    Returns the hashes in order and, for each text, the number of its first word
    (one more entry than texts).
    """
    word = ~breaks[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = word[heads]
    finishes = word.copy()
    finishes[:-1] &= begins[1:] | ~word[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        base = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        size = int(ends[b - 1] - base)
        powers, inverses = _powers(max(_SEGMENT, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base : base + size]] * powers[:size], out=sums[1:])
        s, e = starts[a:b] - base, ends[a:b] - base
        hashes[a:b] = (sums[e] - sums[s]) * inverses[s]
        a = b
    return mix(hashes), np.searchsorted(starts, offsets)


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by joining runs of doubled length."""
    total, width, run, step = None, 0, words, 1
    while True:
        if size & step:
            joined = run[width:]
            total = joined if total is None else mix(total[: len(joined)] * _ODD + joined)
            width += step
        if width == size:
            return total
        run = mix(run[:-step] * _ODD + run[step:]) if len(run) > step else run[:0]
        step *= 2


def runs_inside(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``size`` words that stay inside one text begin, and how many each text has."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts), counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` numbers each, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (one for each word) in each text."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose i-th list has the next ``counts[i]`` of ``values``."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
