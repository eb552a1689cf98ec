"""Stretches of a text that repeat themselves: maximal periodic runs of words.

A run is a stretch whose words recur at a fixed distance, its period, at least ``MIN_REPEATS`` times, and that
no neighbouring word continues. Trying every period would take quadratic time. Instead, runs are found with string
synchronising sets, at scales of 4, 8, 16, ... words:

* At scale ``t`` a few positions are selected by the hashes of the ``t`` words from each place. Whether a
  place is selected depends only on the ``2 t`` words from there, so a run that repeats its words
  repeats its selected places too. Two selected places with the same ``2 t`` words, between ``2 t`` and ``4 t`` words
  apart, propose their distance as a period.
* A stretch that repeats itself within a third of the scale would have all its places selected, so it is
  left out. Such stretches are runs of the smaller scales, found before; the smallest periods are found by
  comparing the words directly.

Every proposal is extended to both sides as far as the words agree. Of proposals for the same stretch the
smallest period stays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.texts import WHITE_SPACE, WordFinder, mix, text_function

MIN_REPEATS = 3
#: Words of the shortest run.
MIN_WORDS = 24
_FIRST_SCALE = 4
_BASE = 0x9E3779B97F4A7C15


class _Hashes:
    """Hashes of any stretch of words, from running sums."""

    def __init__(self, words: np.ndarray):
        self.inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        power = np.full(len(words) + 1, _BASE, dtype=np.uint64)
        self.inverse[0] = power[0] = 1
        self.inverse = np.multiply.accumulate(self.inverse)
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * np.multiply.accumulate(power)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _small_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of a small period, of any length from ``MIN_REPEATS`` periods on, as rows of start, end and period."""
    same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.diff(same)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    return np.stack([start, end, np.full(len(start), period)], axis=1)[end - start >= MIN_REPEATS * period]


def _proposals(hashes: _Hashes, n: int, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods proposed at one scale by selected places with equal context."""
    count = n - 2 * scale + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # ``names`` are the hashes of the ``scale`` words from each place; the highest value marks places left out.
    names = hashes.of(np.arange(n - scale + 1), scale)
    flat = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    edges = np.bincount(flat[:, 0], minlength=n + 1) - np.bincount(flat[:, 1] - scale + 1, minlength=n + 1)
    inside = np.cumsum(edges)[: len(names)] > 0
    highest = np.uint64(2**64 - 1)
    ranks = np.where(inside, highest, np.minimum(mix(names), highest - np.uint64(1)))
    least = _window_minimum(ranks, scale + 1)
    chosen = np.flatnonzero((least != highest) & ((ranks[:count] == least) | (ranks[scale:] == least)))
    context = hashes.of(chosen, 2 * scale)
    places, periods = [], []
    for step in range(1, len(chosen)):
        apart = chosen[step:] - chosen[:-step]
        if not (apart < 4 * scale).any():
            break
        equal = (apart >= 2 * scale) & (apart < 4 * scale) & (context[step:] == context[:-step])
        places.append(chosen[:-step][equal])
        periods.append(apart[equal])
    return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def _reach(hashes: _Hashes, n: int, at: np.ndarray, period: np.ndarray, back: bool) -> np.ndarray:
    """How many words before (``back``) or from ``at`` on equal those one period later."""
    low, high = np.zeros_like(at), at.copy() if back else n - period - at
    while (low < high).any():
        size = (low + high + 1) // 2
        start = at - size if back else at
        same = hashes.of(start, size) == hashes.of(start + period, size)
        low, high = np.where(same, size, low), np.where(same, high, size - 1)
    return low


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in an array of word hashes, as rows of start, end and period, ordered by start and period.

    ``longest`` bounds the length of a run.
    """
    n, hashes = len(words), _Hashes(words)
    runs = np.concatenate([_small_runs(words, period) for period in range(1, 2 * _FIRST_SCALE)])
    scale = _FIRST_SCALE
    while 2 * scale * MIN_REPEATS <= longest:
        at, period = _proposals(hashes, n, scale, runs)
        start = at - _reach(hashes, n, at, period, back=True)
        end = at + _reach(hashes, n, at, period, back=False) + period
        new = np.stack([start, end, period], axis=1)[end - start >= MIN_REPEATS * period]
        runs = np.concatenate([runs, new])
        # A stretch that also has a smaller period is a run of that one.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
        runs = runs[np.concatenate([np.ones(min(len(runs), 1), bool), ~again])]
        scale *= 2
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[bytes], finder: WordFinder) -> pa.Array:
    words = finder.find(texts)
    count = np.diff(words.first)
    # A mark of its own after each text keeps runs inside one text.
    marks = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    row = np.insert(words.hashes, words.first[1:], marks)
    begins = words.first[:-1] + np.arange(len(texts))
    runs = find_runs(row, int(count.max(initial=0)))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    dropped = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(row) + 1) - np.bincount(runs[:, 1], minlength=len(row) + 1)
    kept = np.cumsum(dropped) == 0
    changed = np.bincount(owner, minlength=len(texts))
    rest = []
    for i, text in enumerate(texts):
        parts = text.split()
        rest.append(b" ".join(compress(parts, kept[begins[i] : begins[i] + count[i]]) if changed[i] else parts))
    fields = [runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    items = pa.StructArray.from_arrays([pa.array(field, pa.int64()) for field in fields], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(changed)]), pa.int32()), items)
    return pa.StructArray.from_arrays([lists, pa.array(rest, pa.binary()).view(pa.string())], ["runs", "text"])


def without_repetition(text: Column | str) -> Column:
    """``runs`` of a text, and its words without the repetitions, joined by one space (``text``).

    Each run has ``start`` (number of its first word, from 0), ``length`` and ``period`` in words; runs are ordered by
    start and period, and may overlap. Of every run the words of the first period stay. Words are runs of characters other than ASCII
    white space, compared exactly. A null or empty text has no runs and gives an empty text.
    """

    def build():
        finder = WordFinder(WHITE_SPACE)
        return lambda texts: _collapsed(texts, finder)

    return text_function(build, "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>")(text)


def strongest(runs: Column | str) -> Column:
    """The run with the greatest length in periods, the first one where equal; null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    # Compared as products, as quotients would be rounded.
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, nothing, lambda best, run: F.when(more(best, run), run).otherwise(best))
