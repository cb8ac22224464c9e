"""Texts as sequences of short units, so that work is done once per distinct unit.

A unit is a run of white space followed by a run of other characters. A cut is
made only before ASCII white space that follows a visible character, a place
where word-splitting tokenizers always end a piece; putting together the
results for the units of a text therefore gives exactly the text's result.

Natural text repeats its words, so a worker that remembers what it computed
for a unit handles a text mostly by looking up numbers in arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
# First bytes of characters of two, three and four bytes none of which is white space.
_LETTER_LEAD = np.zeros((3, 256), dtype=bool)
_LETTER_LEAD[0, 0xC3:0xE0] = True
_LETTER_LEAD[1, [0xE0, *range(0xE4, 0xEE)]] = True
_LETTER_LEAD[2, 0xF0:0xF5] = True


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each; a longer text is a part of its own."""
    texts = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after another, and where each text starts (nulls are empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    return value_bytes(texts)


def value_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large string or binary array without nulls, and the edges between its values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[edges[0] : edges[-1]], edges - edges[0]


def unit_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in ``raw`` at which a unit starts; no unit crosses from one text into the next."""
    spaces = np.flatnonzero(_SPACE[raw[1:]]) + 1 if len(raw) else np.zeros(0, np.int64)
    last = raw[spaces - 1]
    ends = _VISIBLE[last]
    rest = np.flatnonzero(last >= 0x80)
    if len(rest):
        at = spaces[rest]
        wide = np.zeros(len(rest), dtype=bool)
        for size in (2, 3, 4):
            wide |= _LETTER_LEAD[size - 2, raw[np.maximum(at - size, 0)]] & (at >= size)
        # U+3000 is the only white space among the kana and marks that begin with its first byte.
        first, second = raw[np.maximum(at - 3, 0)], raw[np.maximum(at - 2, 0)]
        wide |= (first == 0xE3) & ~((second == 0x80) & (last[rest] == 0x80)) & (at >= 3)
        ends[rest] = wide
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[spaces[ends]] = True
    cut[offsets] = True
    cut[len(raw)] = False
    return np.flatnonzero(cut)


def pieces(raw: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The byte strings between consecutive starts, without copying them."""
    ends = np.append(starts, len(raw)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))]
    )


class UnitTable:
    """Numbers for distinct units, with results computed once per unit.

    ``compute`` receives the new units as a list of byte strings and stores
    its results in the order given. When more than ``limit`` units are known, or
    units of more than ``most_bytes`` in all, ``forget`` is called and numbering starts
    anew, so a worker's memory stays bounded whatever the corpus holds.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], None],
        forget: Callable[[], None],
        limit: int = 300_000,
        most_bytes: int = 16 << 20,
    ):
        self._compute, self._forget, self._limit, self._most_bytes = compute, forget, limit, most_bytes
        self._known: dict[bytes, int] = {}
        self._bytes = 0

    def numbers(self, units: pa.Array) -> np.ndarray:
        """The number of each unit; results for all of them exist afterwards."""
        encoded = units.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        if len(self._known) > self._limit or self._bytes > self._most_bytes:
            self._known.clear()
            self._bytes = 0
            self._forget()
        known = self._known
        new = [unit for unit in distinct if unit not in known]
        if new:
            first = len(known)
            self._compute(new)
            known.update(zip(new, range(first, first + len(new)), strict=True))
            self._bytes += sum(map(len, new))
        table = np.fromiter((known[unit] for unit in distinct), np.int64, len(distinct))
        return table[np.asarray(encoded.indices)] if len(units) else np.zeros(0, np.int64)


class Ragged:
    """A growing list of number arrays, read many at a time."""

    def __init__(self, dtype):
        self._dtype = dtype
        self.clear()

    def clear(self) -> None:
        """Forget everything."""
        self._values, self._sizes = np.zeros(0, self._dtype), np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)

    def extend(self, rows: list) -> None:
        """Add one array per row."""
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter((x for row in rows for x in row), self._dtype, int(sizes.sum()))
        self._values = np.concatenate([self._values, flat])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of the given rows end to end, and the end position of each."""
        sizes = self._sizes[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self._starts[rows] - (ends - sizes), sizes) + np.arange(total)
        return self._values[at], ends


def sums_by_text(values: np.ndarray, unit_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the sum of its units' values (0 for a text without units)."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    edges = np.searchsorted(unit_at, offsets)
    return total[edges[1:]] - total[edges[:-1]]
