"""Words of many texts at once, and hashes of every run of consecutive words.

Texts arrive as Arrow strings; all work is on their UTF-8 bytes with numpy.
Word separators are single ASCII bytes, so byte positions never split a
character.  Hashes are polynomials modulo 2**64 taken from running sums, so a
run's hash costs the same for any length of run (Rabin-Karp).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_tables: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; the longest table so far is kept."""
    if base not in _tables or len(_tables[base]) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        _tables[base] = np.cumprod(factors, dtype=np.uint64)
    return _tables[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection on 64 bits)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(values: np.ndarray, base: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of values[first:last] for each pair of bounds."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    return mixed((sums[last] - sums[first]) * powers(pow(base, -1, 1 << 64), n + 1)[first])


@dataclass
class Words:
    """The words of several texts in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and
    ``ends`` are their byte positions in ``data``.
    """

    data: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        first = np.arange(len(self.starts))
        first = first[first + size <= np.repeat(self.bounds[1:], self.counts)]
        return first, runs(self.hashes, WORD_BASE, first, first + size)

    def strings(self) -> pa.Array:
        """The words themselves."""
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(ends), pa.py_buffer(self.data[~IS_SPACE[self.data]]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and where each begins and the last ends; a null text is empty."""
    column = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; a null text has none. ``lower`` folds A-Z before hashing."""
    data, offsets = text_bytes(texts)
    size = len(data)
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    cuts = np.unique(offsets)
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    opens[cuts[cuts < size]] = inside[1:-1][cuts[cuts < size]]
    closes[cuts[cuts > 0] - 1] = inside[1:-1][cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    letters = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends,
                 runs(letters, LETTER_BASE, starts, ends))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice stay near ``most_bytes`` (one row at least)."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
