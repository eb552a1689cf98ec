"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are the hashed words of a text, their stems, its word pairs and its pairs with one word left out
between them, each counted once. Stems are the words' first bytes, in several lengths; they carry what was learned
to other endings of a word, which matters where words are inflected or joined. FTRL-proximal gives every feature its own learning rate and sets the
weights of features without evidence to exactly zero, so the trained model is a short list
of weights that every task can hold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.decontamination import SEPARATORS
from spendlens.llm.texts import WordFinder, Words, blocks, mix, text_function

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6, 7)


class ToxicityModel(NamedTuple):
    """``slots`` (sorted) with their ``weights``, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature slot and text index of every word, stem, word pair and skip pair of a block."""
    owner = words.owner()
    slots, owners = [words.hashes, *words.stems], [owner] * (1 + len(words.stems))
    for gap in (1, 2):
        same = owner[:-gap] == owner[gap:]
        pair = mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + words.hashes[gap:])
        slots.append(pair[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(slots) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(
    examples: list[tuple[np.ndarray, float]], passes: int, alpha: float, beta: float, l1: float, l2: float
) -> ToxicityModel:
    """FTRL-proximal over ``(slots, label)`` examples in the given order; every slot present has value 1."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0  # the intercept is not regularised

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for slots, label in examples:
            at = np.append(slots, size)
            w = weights(at)
            gradient = _sigmoid(w.sum()) - label
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    final = weights(np.arange(size + 1))
    used = np.flatnonzero(final[:size])
    return ToxicityModel(used, final[used], float(final[size]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    passes: int = 5,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.01,
) -> ToxicityModel:
    """Fit on ``labels(doc_id, toxic)`` joined to ``docs(doc_id, text)``.

    At most ``max_rows`` labelled rows are used, picked by a hash of their id, so that one
    task can train on them whatever the number of labels. Rows without a label or text are skipped.
    Without any labelled row the model scores every text 0.5.
    """
    order = F.xxhash64("doc_id")
    picked = (
        labels.select("doc_id", F.col("toxic").cast("double").alias("toxic"))
        .where("toxic is not null and doc_id is not null")
        .orderBy(order, "doc_id", "toxic")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")

    def fit(batches):
        finder, rows = WordFinder(SEPARATORS, fold_case=True), []
        for batch in batches:
            # A block can hold many texts; their features come out grouped by text.
            labels_left = batch.column("toxic").to_pylist()
            for texts in blocks(batch.column("text")):
                slots, owners = _features(finder.find(texts, STEM_BYTES))
                by_text = np.argsort(owners, kind="stable")
                cuts = np.cumsum(np.bincount(owners, minlength=len(texts)))[:-1]
                rows += [(np.unique(s).astype(np.int32), label) for s, label in zip(np.split(slots[by_text], cuts), labels_left)]
                labels_left = labels_left[len(texts) :]
        model = fit_ftrl(rows, passes, alpha, beta, l1, l2)
        yield pa.RecordBatch.from_pydict(
            {"slots": [model.slots.tolist()], "weights": [model.weights.tolist()], "bias": [model.bias]}
        )

    one_task = sample.repartition(1).sortWithinPartitions(order, "doc_id", F.xxhash64("text", "toxic"))
    model = one_task.mapInArrow(fit, "slots array<bigint>, weights array<double>, bias double").collect()
    if not model:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(np.array(model[0].slots, dtype=np.int64), np.array(model[0].weights), model[0].bias)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get that of the intercept."""

    def build():
        finder = WordFinder(SEPARATORS, fold_case=True)
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.slots] = model.weights

        def work(texts: list[bytes]) -> pa.Array:
            slots, owners = _features(finder.find(texts, STEM_BYTES))
            used = weights[slots] != 0
            # Few features have weight; only those are made distinct within their text.
            present = np.unique(owners[used] << FEATURE_BITS | slots[used])
            sums = np.bincount(present >> FEATURE_BITS, weights[present & ((1 << FEATURE_BITS) - 1)], len(texts))
            return pa.array(_sigmoid(sums + model.bias), pa.float64())

        return work

    return text_function(build, "double")(text)
