"""Stretches of a text that repeat the same few words over and over.

A run is a longest stretch of words in which every word equals the one ``period``
words before it. Every run with at least two rounds of its period holds two
neighbouring points of the grid 0, period, 2 * period, ...; so it is enough to ask,
for each period and each pair of neighbouring grid points, how far the text goes on
equally after and before them. These harmonic grids have about n * log(n) points.

The length of the common continuation of two places comes from a difference cover:
among the places that the cover samples, there are two equally far behind any two
places, and fewer than ``COVER`` words behind them. Only sampled suffixes are sorted;
the least common prefix between their ranks, read from a sparse table, does the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordframe.llm.columns import picked
from recordframe.llm.units import pieces, text_bytes, text_slices

# Any two numbers differ, modulo COVER, as two of the sampled ones do.
COVER, SAMPLED = 13, np.array([0, 1, 3, 9])
# Pairs of grid points compared at once.
GRID_PAIRS = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SLOT = np.full(COVER, -1)
_SLOT[SAMPLED] = np.arange(len(SAMPLED))


def _steps_to_samples() -> np.ndarray:
    """For two places modulo ``COVER``, how many words behind them both are sampled."""
    at = np.arange(COVER)
    ahead = _SLOT[(at[:, None] + at) % COVER] >= 0
    return (ahead[:, None, :] & ahead[None, :, :]).argmax(axis=2)


_STEPS = _steps_to_samples()


class Continuations:
    """How many words two places of one text have in common from there on.

    ``words`` holds the numbered words of all texts, ``edges`` where each text begins
    and ends. Places are given as text, and position in the text.
    """

    def __init__(self, words: np.ndarray, edges: np.ndarray):
        sizes = np.diff(edges)
        room = (sizes // COVER + 2) * COVER
        self._base = np.cumsum(room) - room
        self._words = np.zeros(int(room.sum()) + COVER, np.int64)
        self._words[np.arange(len(words)) + np.repeat(self._base - edges[:-1], sizes)] = words.astype(np.int64) + 1
        blocks = int(room.sum()) // COVER
        at = (np.arange(blocks)[:, None] * COVER + SAMPLED).ravel()
        text = np.repeat(np.repeat(np.arange(len(sizes)), room // COVER), len(SAMPLED))
        self._sort(at, text, np.flatnonzero(at - self._base[text] <= sizes[text]))

    def _sample(self, places: np.ndarray) -> np.ndarray:
        return places // COVER * len(SAMPLED) + _SLOT[places % COVER]

    def _sort(self, at: np.ndarray, text: np.ndarray, samples: np.ndarray) -> None:
        """Rank the samples by what follows them, twice as many words in every pass, and keep the passes' ranks."""
        places = at[samples]
        keys = [self._words[places + k] << 32 | self._words[places + k + 1] for k in range(0, COVER - 1, 2)]
        keys += [self._words[places + COVER - 1]]
        order = np.lexsort([*keys[::-1], text[samples]])
        changed = np.diff(text[samples][order], prepend=-1) != 0
        for key in keys:
            changed[1:] |= np.diff(key[order]) != 0
        rank = np.full(len(at), -1)
        rank[samples[order]] = np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))
        passes, width = [rank], COVER
        while True:
            times = np.bincount(rank[samples], minlength=len(samples) + 1)
            tied = samples[times[rank[samples]] > 1]
            if not len(tied):
                break
            follows = rank[self._sample(at[tied] + width)]
            order = np.lexsort([follows, rank[tied]])
            tied, group, follows = tied[order], rank[tied][order], follows[order]
            number = np.arange(len(tied))
            begins = np.diff(group, prepend=-1) != 0
            differs = begins | (np.diff(follows, prepend=-2) != 0)
            first, start = (np.maximum.accumulate(np.where(new, number, 0)) for new in (begins, differs))
            rank = rank.copy()
            rank[tied] = group + start - first
            passes.append(rank)
            width *= 2
        self._rank = rank
        self._measure(at, samples[np.argsort(rank[samples])], passes)

    def _measure(self, at: np.ndarray, order: np.ndarray, passes: list[np.ndarray]) -> None:
        """A table of least common prefixes over 1, 2, 4, ... neighbours in rank."""
        one, two = at[order[:-1]], at[order[1:]]
        common = np.zeros(len(one), np.int64)
        for k in range(len(passes) - 1, -1, -1):
            a, b = self._sample(one + common), self._sample(two + common)
            common += np.where(passes[k][a] == passes[k][b], COVER << k, 0)
        more = np.arange(len(one))
        for _ in range(COVER):
            more = more[self._words[one[more] + common[more]] == self._words[two[more] + common[more]]]
            common[more] += 1
        self._least = [common]
        while 2 << (len(self._least) - 1) <= len(common):
            last, width = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-width], last[width:]))

    def _between_samples(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        a, b = self._rank[self._sample(one)], self._rank[self._sample(two)]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.zeros(len(one), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self._least[k][low[here]], self._least[k][high[here] - (1 << k)])
        return found

    def common(self, text: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Equal words from ``one`` and from ``two`` on, which are different positions of ``text``."""
        one, two = self._base[text] + one, self._base[text] + two
        steps = _STEPS[one % COVER, two % COVER]
        found, left = np.zeros(len(one), np.int64), np.arange(len(one))
        for k in range(COVER):
            arrived = left[steps[left] == k]
            found[arrived] = k + self._between_samples(one[arrived] + k, two[arrived] + k)
            left = left[steps[left] > k]
            left = left[self._words[one[left] + k] == self._words[two[left] + k]]
            found[left] = k + 1
        return found


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, position and period of all pairs of neighbouring grid points, a bounded number at a time."""
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    pairs = (sizes[text] - 1) // period
    ends = np.cumsum(pairs)
    begin = 0
    while begin < len(text):
        done = ends[begin] - pairs[begin]
        end = max(begin + 1, int(np.searchsorted(ends, done + GRID_PAIRS, side="right")))
        some = pairs[begin:end]
        which = np.repeat(np.arange(begin, end), some)
        step = np.arange(len(which)) - np.repeat(ends[begin:end] - some - done, some)
        yield text[which], step * period[which], period[which]
        begin = end


def _some_equal(words: np.ndarray, edges: np.ndarray, least: int) -> np.ndarray:
    """Which texts have neighbouring grid points around which enough words are equal for a run."""
    # Half of the shortest run at least lies around a pair of its grid points.
    need = max(1, least // 2)
    hit = np.zeros(len(edges) - 1, dtype=bool)
    for text, at, period in _grid(np.diff(edges)):
        here = np.flatnonzero(words[edges[text] + at] == words[edges[text] + at + period])
        text, at, period = text[here], edges[text[here]] + at[here], period[here]
        equal = np.ones(len(text), np.int64)
        for direction in (1, -1):
            going = np.arange(len(text))
            for k in range(1, need):
                place = at[going] + direction * k
                if direction > 0:
                    inside = place + period[going] < edges[text[going] + 1]
                else:
                    inside = place >= edges[text[going]]
                going, place = going[inside], place[inside]
                going = going[words[place] == words[place + period[going]]]
                equal[going] += 1
        hit[text[equal >= need]] = True
    return hit


def word_runs(words: np.ndarray, edges: np.ndarray, least: int) -> np.ndarray:
    """Text, start, length and smallest period of every run, a row each, sorted by these but for the length.

    ``words`` holds the numbered words of all texts, ``edges`` where each text begins
    and ends. A run has at least ``least`` words and two rounds of its period.
    """
    wanted = np.flatnonzero(_some_equal(words, edges, least))
    if not len(wanted):
        return np.zeros((0, 4), np.int64)
    sizes = np.diff(edges)[wanted]
    inner = np.concatenate([[0], np.cumsum(sizes)])
    offset = np.arange(inner[-1]) - np.repeat(inner[:-1], sizes)
    chosen = words[np.repeat(edges[wanted], sizes) + offset]
    backwards = words[np.repeat(edges[wanted] + sizes - 1, sizes) - offset]
    after, before = Continuations(chosen, inner), Continuations(backwards, inner)
    found = []
    for text, at, period in _grid(sizes):
        here = np.flatnonzero(chosen[inner[text] + at] == chosen[inner[text] + at + period])
        text, at, period = text[here], at[here], period[here]
        start = at - before.common(text, sizes[text] - at, sizes[text] - at - period)
        length = at + period + after.common(text, at, at + period) - start
        runs = np.stack([text, start, length, period], axis=1)
        found.append(np.unique(runs[length >= np.maximum(least, 2 * period)], axis=0))
    runs = np.concatenate(found)
    # A run also shows at multiples of its period, as the same stretch.
    runs = runs[np.lexsort([runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]])]
    runs = runs[(np.diff(runs[:, :3], axis=0, prepend=-1) != 0).any(axis=1)]
    runs = runs[np.lexsort([runs[:, 3], runs[:, 1], runs[:, 0]])]
    runs[:, 0] = wanted[runs[:, 0]]
    return runs


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, numbered, and the edges between the texts."""
    raw, offsets = text_bytes(texts)
    shown = ~_SPACE[raw]
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[1:-1] = ~shown[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1] & shown)
    place = np.cumsum(shown) - 1
    return pieces(raw[shown], place[starts]).dictionary_encode(), np.searchsorted(starts, offsets)


def _search(least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=1 << 20):
                words, edges = _words(part.column("text"))
                runs = word_runs(np.asarray(words.indices), edges, least)
                begins = edges[runs[:, 0]] + runs[:, 1]
                depth = np.bincount(begins + runs[:, 3], minlength=len(words) + 1)
                depth -= np.bincount(begins + runs[:, 2], minlength=len(words) + 1)
                stays = np.cumsum(depth)[:-1] == 0
                left = words.filter(pa.array(stays)).cast(pa.large_binary()).cast(pa.string())
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(stays)])[edges].astype(np.int32), left)
                fields = [pa.array(np.ascontiguousarray(runs[:, k])) for k in (1, 2, 3)]
                bounds = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(edges)),
                        pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                        pc.binary_join(lists, " "),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return search


def periodic_runs(df: DataFrame, least_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``n_words``, its ``runs``, and the text ``collapsed`` without their repetitions.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch
    of ``least_words`` words or more in which words ``period`` apart are equal, at least
    two periods long; no neighbouring word extends it, and no smaller period fits.
    ``runs`` holds ``start``, ``length`` and ``period``, sorted by start and period.
    ``collapsed`` has the words that no run contains after its first period, joined by
    single spaces. Null texts and texts without words have no runs and collapse to
    an empty text. Ids are whole numbers or null; repeated rows are searched once each.
    """
    texts = picked(df, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        _search(least_words),
        "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
    )
