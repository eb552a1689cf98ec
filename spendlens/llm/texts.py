"""Whole texts inside Arrow tasks: a column function over batches, and words found in bulk.

:func:`text_function` turns a function of a list of UTF-8 texts into a column function.
:class:`WordFinder` finds and hashes the words of many texts with array operations, so a
task spends a few operations per byte rather than a Python call per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of one block of texts; a longer text is a block of its own. Working arrays take about 60 bytes for each.
BLOCK_BYTES = 1 << 19
#: Texts turned into Python objects at once.
_ROWS = 256

_MULTIPLIER = 0x9E3779B97F4A7C15


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts of an Arrow column in order, in lists of about ``limit`` bytes; null becomes empty."""
    texts, size = [], 0
    parts = (column.slice(start, _ROWS).cast(pa.binary()).to_pylist() for start in range(0, len(column), _ROWS))
    for text in chain.from_iterable(parts):
        text = text or b""
        if texts and size + len(text) > limit:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    yield texts


def text_function(build: Callable[[], Callable[[list[bytes]], pa.Array]], returns: str) -> Callable[..., Column]:
    """Column function over whole texts. ``build`` runs once in each task; what it returns maps texts to results."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = build()
        for column in columns:
            yield pa.concat_arrays([work(texts) for texts in blocks(column)])

    return F.arrow_udf(run, returns)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Words of a block of texts, in order.

    ``hashes`` has one entry per word; text ``i`` owns the words ``first[i]`` to ``first[i + 1]``.
    ``letters`` counts the code points inside words of each text. ``stems`` has one row of hashes for each
    stem length asked for.
    """

    hashes: np.ndarray
    first: np.ndarray
    letters: np.ndarray
    stems: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class WordFinder:
    """Finds words as runs of bytes outside ``separators`` (which must hold the line feed).

    A word's hash is a polynomial of its bytes modulo 2**64, taken from running sums over
    the block. With ``fold_case`` the letters A to Z count as a to z.
    """

    def __init__(self, separators: bytes, fold_case: bool = False):
        form = np.arange(256, dtype=np.uint8)
        if fold_case:
            form[ord("A") : ord("Z") + 1] += 32
        self.value = mix((form.astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIER))
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        self.value[~self.inside] = 0
        self.starts_letter = self.inside & ((np.arange(256) & 0xC0) != 0x80)
        self.power = self.inverse = np.ones(0, dtype=np.uint64)

    def _reach(self, size: int) -> None:
        if len(self.power) < size:
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            for name, base in (("power", _MULTIPLIER), ("inverse", inverse)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def find(self, texts: list[bytes], stem_bytes: Sequence[int] = ()) -> Words:
        """The words of ``texts``, with stems cut to each length of ``stem_bytes``; a shorter word is its own stem."""
        stems = np.zeros((len(stem_bytes), 0), np.uint64)
        if not texts:
            return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64), stems)
        joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        begins = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(text) + 1 for text in texts], out=begins[1:])
        self._reach(len(joined))
        inside = self.inside[joined]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate([[0], edges])
        start, end = edges[0::2], edges[1::2]
        sums = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum(self.value[joined] * self.power[: len(joined)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * self.inverse[start])
        if stem_bytes:
            cuts = np.minimum(end, start + np.array(stem_bytes)[:, None])
            stems = mix((sums[cuts] - sums[start]) * self.inverse[start])
        letters = np.add.reduceat(self.starts_letter[joined].astype(np.int64), begins[:-1])
        return Words(hashes, np.searchsorted(start, begins), letters, stems)


def sequence_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside one text, with the position of its first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = words.hashes[:n].copy()
    for k in range(1, length):
        hashes = hashes * np.uint64(_MULTIPLIER) + words.hashes[k : k + n]
    owner = words.owner()
    position = np.flatnonzero(owner[:n] == owner[length - 1 :])
    return mix(hashes[position]), position
