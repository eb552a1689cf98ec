"""Text quality: countable rules, and how much a text resembles trusted texts.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials are counted
over them, one from the trusted texts and one from the whole corpus. A text's score is the
mean log-ratio of the two over its features, so long and short texts compare. The decision
is a fixed threshold on that score for every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import WHITE_SPACE, WordFinder, Words, blocks, sequence_hashes, text_function

BUCKET_BITS = 16
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every word and word pair."""
    owner = words.owner()
    pairs, position = sequence_hashes(words, 2)
    hashes = np.concatenate([words.hashes, pairs])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([owner, owner[position]])


def bucket_counts(docs: DataFrame) -> DataFrame:
    """``bucket``, ``trusted`` and ``corpus``: feature counts over all rows of ``docs(text, trusted)``.

    Each task adds its rows up before the shuffle and sends one row per bucket.
    """

    def count(batches):
        finder = WordFinder(WHITE_SPACE)
        total = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            trusted = np.array(batch.column("trusted").to_pylist(), dtype=bool)
            for texts in blocks(batch.column("text")):
                buckets, owner = _buckets(finder.find(texts))
                total[0] += np.bincount(buckets[trusted[: len(texts)][owner]], minlength=1 << BUCKET_BITS)
                total[1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
                trusted = trusted[len(texts) :]
        seen = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in total)], ["bucket", "trusted", "corpus"])

    counted = docs.select("text", "trusted").mapInArrow(count, "bucket bigint, trusted bigint, corpus bigint")
    return counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus"))


def trust_weights(docs: DataFrame) -> np.ndarray:
    """Log-ratio of trusted to corpus frequency for every bucket, with one added to each count."""
    counts = np.ones((2, 1 << BUCKET_BITS))
    for row in bucket_counts(docs).collect():  # one row per bucket, a fixed number
        counts[:, row.bucket] += (row.trusted, row.corpus)
    trusted, corpus = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    return trusted - corpus


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text inside a run of three words that occurs again in the text."""
    hashes, position = sequence_hashes(words, REPEAT_WORDS)
    owner = words.owner()
    keys = hashes + owner[position].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = position[order[np.append(same, False) | np.append(False, same)]] if len(keys) else position
    marked = np.zeros(len(words.hashes), dtype=bool)
    for k in range(REPEAT_WORDS):
        marked[repeated + k] = True
    return np.bincount(owner[marked], minlength=len(words.first) - 1)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_quality(text: Column | str, weights: np.ndarray) -> Column:
    """Struct of a text's measures and its ``score`` against ``weights``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words inside runs of three words that occur
    more than once. Texts without words (and null) have zeros everywhere.
    """

    def build():
        finder = WordFinder(WHITE_SPACE)

        def work(texts: list[bytes]) -> pa.Array:
            words = finder.find(texts)
            buckets, owner = _buckets(words)
            sums = np.bincount(owner, weights[buckets], len(texts))
            features = np.bincount(owner, minlength=len(texts))
            columns = [
                np.diff(words.first),
                words.letters,
                np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], dtype=np.int64),
                np.array([_repeated_lines(t) for t in texts], dtype=np.int64),
                _repeated_words(words),
            ]
            score = sums / np.maximum(features, 1)
            return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(score)], [*_MEASURES, "score"])

        return work

    return text_function(build, ", ".join(f"{name} bigint" for name in _MEASURES) + ", score double")(text)


def fails_rules(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """True for measured texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
