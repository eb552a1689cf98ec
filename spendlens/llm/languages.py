"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the product of its
letters' vectors, each rotated by its place in the trigram; a text is the sum of its trigrams and a language the sum of
its texts. Sums of unrelated trigrams are nearly orthogonal, so the cosine between a text and a
language measures how far their trigram counts agree. What all languages share is taken out
by measuring from the mean of the profiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import blocks, mix, text_function

DIMENSIONS = 512
_SPACE = 32
#: Cells of the text-by-trigram table that is multiplied at once.
_CELLS = 1 << 22


class _Encoder:
    def __init__(self):
        self.letter = np.array([chr(c).isalpha() for c in range(1 << 16)])

    def codes(self, text: bytes) -> np.ndarray:
        """Code points of the lower-cased text, with a space for everything but letters."""
        codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        if len(codes) and codes.max() >= 1 << 16:
            rare = codes >= 1 << 16
            # Letters beyond the first plane share one vector.
            codes = np.where(rare, [0xFFDC if chr(c).isalpha() else _SPACE for c in np.where(rare, codes, _SPACE)], codes)
        return np.where(self.letter[codes], codes, _SPACE).astype(np.int64)

    def vectors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The vector of each text, and whether it has a letter."""
        parts = [self.codes(text) for text in texts]
        gap = np.full(1, _SPACE)
        letters = np.concatenate([gap, *(x for part in parts for x in (part, gap))])
        size = np.array([len(part) + 1 for part in parts])
        owner = np.repeat(np.arange(len(texts)), size)
        alphabet = np.flatnonzero(np.bincount(letters, minlength=_SPACE + 1))
        rank = np.zeros(1 << 16, dtype=np.int64)
        rank[alphabet] = np.arange(len(alphabet))
        ranked, n = rank[letters], len(alphabet)
        # A trigram has a letter in its middle, so none reaches over two words or texts.
        middle = np.flatnonzero(letters[1:-1] != _SPACE) + 1
        trigrams = (ranked[middle - 1] * n + ranked[middle]) * n + ranked[middle + 1]
        owner = owner[middle - 1]
        distinct, column = _distinct(trigrams, n**3)
        vector = _letter_vectors(alphabet)
        table = np.roll(vector, 2, axis=1)[distinct // n**2]
        table *= np.roll(vector, 1, axis=1)[distinct // n % n]
        table *= vector[distinct % n]
        result = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        rows = max(1, _CELLS // max(1, len(distinct)))
        cuts = np.searchsorted(owner, np.arange(0, len(texts) + rows, rows))
        for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            first, height = k * rows, min(rows, len(texts) - k * rows)
            cells = (owner[start:stop] - first) * len(distinct) + column[start:stop]
            counts = np.bincount(cells, minlength=height * len(distinct)).reshape(height, len(distinct))
            result[first : first + height] = counts.astype(np.float32) @ table
        return result, np.bincount(owner, minlength=len(texts)) > 0


def _distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the index of each value among them."""
    if bound > 1 << 22:
        return np.unique(values, return_inverse=True)
    found = np.flatnonzero(np.bincount(values, minlength=1))
    rank = np.zeros(bound, dtype=np.int64)
    rank[found] = np.arange(len(found))
    return found, rank[values]


def _letter_vectors(alphabet: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 for each code point, the same in every task."""
    places = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    words = mix(mix(alphabet.astype(np.uint64) + np.uint64(1))[:, None] + places * np.uint64(0x9E3779B97F4A7C15))
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs(text, lang)``, summed over all its texts.

    Each text counts with unit length. Each task sends one vector per language. Rows without a
    language, and texts without a letter, add nothing.
    """

    def add(batches):
        encoder, sums = _Encoder(), {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for texts in blocks(batch.column("text")):
                vectors = _unit(encoder.vectors(texts)[0])
                for lang in set(langs[: len(texts)]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[: len(texts)] == lang].sum(axis=0, dtype=np.float64)
                langs = langs[len(texts) :]
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "profile": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))}
        )

    parts = docs.select("text", "lang").where("lang is not null").mapInArrow(add, "lang string, profile array<double>")
    values = parts.select("lang", F.posexplode("profile").alias("place", "value"))
    summed = values.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("cells")).collect()
    return {row.lang: np.array([cell.value for cell in row.cells]) for row in sorted(rows)}


def language(text: Column | str, profiles: dict[str, np.ndarray]) -> Column:
    """Struct ``lang`` and ``score``: the language with the largest cosine, mapped to 0..1.

    Null and texts without a letter are ``und`` with score 0, as is every text without profiles.
    The first language by name wins a tie.
    """
    names = sorted(profiles)

    def build():
        encoder = _Encoder()
        unit = _unit(np.array([profiles[name] for name in names])) if names else np.zeros((1, DIMENSIONS))
        mean = unit.mean(axis=0) if len(names) > 1 else 0
        target = _unit(unit - mean)

        def work(texts: list[bytes]) -> pa.Array:
            vectors, lettered = encoder.vectors(texts) if texts else (np.zeros((0, DIMENSIONS)), np.zeros(0, bool))
            cosine = _unit(_unit(vectors) - mean) @ target.T
            best, known = cosine.argmax(axis=1), lettered & bool(names)
            langs = [names[b] if k else "und" for b, k in zip(best, known)]
            score = np.where(known, (1 + cosine.max(axis=1)) / 2, 0).clip(0, 1)
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

        return work

    return text_function(build, "lang string, score double")(text)
