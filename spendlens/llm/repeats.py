"""Removal of passages that stand earlier in the corpus, found behind a count-min filter.

A window is a run of ``window`` consecutive words of one document. A word goes when it lies in
a window whose words also start earlier: in a document with a smaller id, or further up in the
same document. The first copy of every passage stays.

Most windows occur once, so the corpus is read twice. The first pass counts the windows in
count-min sketches, one for each task, and adds them up. A cell's count is at least that of every window that
falls into it, so a window that occurs twice is never estimated to occur once. The second pass
sends only the windows estimated repeated to an exact grouping by their hash (128 bits), which finds the
first document of each. Windows estimated repeated by mistake end up alone there and stay.

Windows are counted through an anchor: the shingle of ``_ANCHOR`` words with the smallest hash inside
the window. Equal windows have equal anchors, at different places of the corpus if the windows are,
so an anchor occurs at least as often as each of its windows; neighbouring windows share
anchors, which leaves about a seventh of the cells to fill.

The sketch has a fixed size. The fuller it is, the more windows are grouped exactly for nothing;
the result does not change.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import WHITE_SPACE, WordFinder, blocks, mix, sequence_hashes

WINDOW = 20
#: Words of an anchor.
_ANCHOR = 8
#: Cells of each of the two rows of the sketch, as a power of two.
CELL_BITS = 27
_ROWS = 2
#: Cells of the sketch that travel together; their offsets fit in two bytes.
_CHUNK = 1 << 16
#: Cells gathered in a task before they are sent.
_GATHERED = 1 << 21
#: Tasks that add up the sketches, each holding its part of the cells.
_MERGING = 32


class Windows(NamedTuple):
    """Windows of a block of texts: a hash, the first word, the text, and the anchor's hash and first word."""

    hashes: np.ndarray
    start: np.ndarray
    owner: np.ndarray
    anchor: np.ndarray
    anchor_start: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbouring values, the first one where equal."""
    best = np.arange(len(values))
    have = 1
    while have < width:
        step = min(have, width - have)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        have += step
    return best


def _windows(words, window: int) -> Windows:
    hashes, start = sequence_hashes(words, window)
    size = min(_ANCHOR, window)
    shingles = words.hashes[: max(len(words.hashes) - size + 1, 0)].copy()
    for k in range(1, size):
        shingles = shingles * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k : k + len(shingles)]
    shingles = mix(shingles)
    # Only windows inside one text are looked up, so shingles across texts do no harm.
    at = _smallest(shingles, window - size + 1)[start] if len(start) else start
    return Windows(hashes, start, words.owner()[start], shingles[at], at)


def _cells(anchors: np.ndarray, cell_bits: int) -> np.ndarray:
    """The anchor's cell in each row of the sketch, numbered through all rows."""
    mask = np.uint64((1 << cell_bits) - 1)
    rows = [(anchors >> np.uint64(32 * row)) & mask for row in range(_ROWS)]
    return np.stack([cells + np.uint64(row << cell_bits) for row, cells in enumerate(rows)])


def _sketch(docs: DataFrame, window: int, cell_bits: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether it counted two anchors or more."""

    def send(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(np.concatenate(parts))
        # Counts above two need not be told apart.
        cells = cells[np.concatenate([np.ones(min(len(cells), 2), bool), cells[2:] != cells[:-2]])]
        chunks, first = np.unique(cells // _CHUNK, return_index=True)
        offsets = np.split((cells % _CHUNK).astype("<u2"), first[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(chunks.astype(np.int32)), pa.array([part.tobytes() for part in offsets], pa.binary())], ["chunk", "cells"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, parts, size = WordFinder(WHITE_SPACE), [], 0
        for batch in batches:
            for texts in blocks(batch.column(0)):
                found = _windows(finder.find(texts), window)
                _, first = np.unique(found.anchor_start, return_index=True)
                parts.append(_cells(found.anchor[first], cell_bits).ravel().astype(np.int64))
                size += len(parts[-1])
                if size > _GATHERED:
                    yield send(parts)
                    parts, size = [], 0
        if size:
            yield send(parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = np.bincount(np.frombuffer(cells, "<u2"), minlength=_CHUNK)
                counts[chunk] = np.minimum(seen + counts.get(chunk, 0), 2).astype(np.uint8)
        if counts:
            bits = [np.packbits(seen > 1, bitorder="little").tobytes() for seen in counts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())], ["chunk", "bits"])

    partial = docs.select("text").mapInArrow(count, "chunk int, cells binary")
    merged = partial.repartition(_MERGING, "chunk").mapInArrow(merge, "chunk int, bits binary")
    result = np.zeros(_ROWS << cell_bits >> 3, dtype=np.uint8)
    width = _CHUNK // 8
    for row in merged.toLocalIterator():  # the size of the sketch bounds the rows
        result[row.chunk * width : (row.chunk + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return result


def _repeated(found: Windows, sketch: np.ndarray, cell_bits: int) -> np.ndarray:
    """Whether each window is estimated to occur more than once."""
    cells = _cells(found.anchor, cell_bits)
    return np.all(sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1, axis=0)


def _keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One number for a hash inside a text of the block."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def _second_hashes(words: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Another hash of the windows at ``start``; with it, chance agreements are negligible at any size."""
    result = np.zeros(len(start), dtype=np.uint64)
    for k in range(window):
        result = mix(result + words[start + k])
    return result


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, cell_bits: int = CELL_BITS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space) of every row of ``docs``.

    Words are runs of characters other than ASCII white space, compared exactly. Null and empty texts have
    no words, and texts shorter than a window keep theirs. Rows that share a ``doc_id`` are not earlier than each other; rows with a
    null ``doc_id`` come last. Other columns are ignored. ``docs`` is read three times, so it must be stored.
    """
    if not 16 <= cell_bits <= 32 or window < 1:
        raise ValueError("window must be at least 1 and cell_bits from 16 to 32")
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs, window, cell_bits))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(WHITE_SPACE)
        for batch in batches:
            at = 0
            for texts in blocks(batch.column("text")):
                words = finder.find(texts)
                found = _windows(words, window)
                picked = np.flatnonzero(_repeated(found, sketch.value, cell_bits))
                # Each window once for each text.
                _, first = np.unique(_keys(found.hashes[picked], found.owner[picked]), return_index=True)
                picked = picked[first]
                second = _second_hashes(words.hashes, found.start[picked], window)
                ids = batch.column("doc_id").slice(at, len(texts)).take(pa.array(found.owner[picked]))
                columns = [ids, pa.array(found.hashes[picked].view(np.int64)), pa.array(second.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b"])
                at += len(texts)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(WHITE_SPACE)
        for batch in batches:
            at = 0
            for texts in blocks(batch.column("text")):
                words = finder.find(texts)
                found = _windows(words, window)
                lists = batch.column("owned").slice(at, len(texts))
                owned = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                own = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                picked = np.flatnonzero(_repeated(found, sketch.value, cell_bits))
                keys = _keys(found.hashes[picked], found.owner[picked])
                # A window stays where it stands first in its text, if its text is the first to have it.
                later = np.ones(len(picked), dtype=bool)
                later[np.unique(keys, return_index=True)[1]] = False
                start = found.start[picked[later | ~np.isin(keys, _keys(owned, own))]]
                edges = np.bincount(start, minlength=len(words.hashes) + 1)[: len(words.hashes) + 1]
                edges -= np.bincount(start + window, minlength=len(words.hashes) + 1)
                kept = np.cumsum(edges)[:-1] == 0
                first = words.first
                left = np.diff(np.concatenate([[0], np.cumsum(kept)])[first])
                n = np.diff(first)
                rest = [
                    b" ".join(text.split() if left[i] == n[i] else compress(text.split(), kept[first[i] : first[i + 1]]))
                    for i, text in enumerate(texts)
                ]
                ids = batch.column("doc_id").slice(at, len(texts))
                columns = [ids, pa.array(n), pa.array(n - left), pa.array(rest, pa.binary()).view(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])
                at += len(texts)

    found = docs.select("doc_id", "text").mapInArrow(suspects, f"doc_id {id_type}, a long, b long")
    firsts = found.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    # A text owns at most as many windows as it has words.
    owned = firsts.groupBy("first").agg(F.collect_list("a").alias("owned"))
    joined = docs.select("doc_id", "text").join(owned, F.col("doc_id").eqNullSafe(F.col("first")), "left")
    return joined.select("doc_id", "text", "owned").mapInArrow(
        clean, f"doc_id {id_type}, n_words long, n_removed long, text string"
    )
