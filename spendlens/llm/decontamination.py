"""Benchmark passages inside documents, found by winnowing.

Every run of ``span_words`` words is reduced to the smallest hash among its shorter k-grams.
Equal runs have equal minima, so a document run can only equal a benchmark run if its minimum is
among the benchmark's minima; no shared run of that length is missed. The benchmark's minima are
summed into a bitmap of fixed size, whatever the size of the benchmark, which every task
holds. Runs that pass it are joined with the benchmark's runs on their words, which settles
the match, and overlapping runs are merged into the full shared passages. Texts shorter than a run
are searched for as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import WordFinder, Words, mix, text_function
from spendlens.plans.workspace import new_workspace

#: Words are runs of digits, letters a to z and characters outside ASCII, after lower-casing A to Z.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATORS = bytes(b for b in range(128) if not bytes([b]).isalnum())
BITMAP_BITS = 24
_PAGE_BITS = 8 * 4096

_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("words", pa.string())]))


def run_minima(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest k-gram hash of every run of ``length`` words inside one text, and the runs' first words."""
    k = (length + 1) // 2
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = words.hashes[: len(words.hashes) - k + 1].copy()
    for j in range(1, k):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words.hashes[j : j + len(grams)]
    least = grams[:n]
    for j in range(1, length - k + 1):
        least = np.minimum(least, grams[j : j + n])
    owner = words.owner()
    start = np.flatnonzero(owner[:n] == owner[length - 1 :])
    return mix(least[start] + np.uint64(length)), start


def _run(words: list[bytes], start: int, length: int) -> dict:
    return {"start": start, "length": length, "words": b" ".join(words[start : start + length]).decode("utf-8", "replace")}


def _item_runs(span_words: int):
    """The runs of a benchmark text, with the slot of each in the bitmap."""

    def build():
        finder = WordFinder(SEPARATORS, fold_case=True)

        def work(texts: list[bytes]) -> pa.Array:
            result = []
            for text in texts:
                words = _WORD.findall(text.lower())
                length = min(len(words), span_words)
                minima, starts = run_minima(finder.find([text]), length) if words else ([], [])
                slots = [int(m) % (1 << BITMAP_BITS) + 1 for m in minima]
                result.append([_run(words, int(s), length) | {"slot": slot} for s, slot in zip(starts, slots)])
            return pa.array(result, pa.list_(pa.struct([*_RUNS.value_type, pa.field("slot", pa.int64())])))

        return work

    return text_function(build, "array<struct<start:int,length:int,words:string,slot:bigint>>")


def _candidate_runs(lengths: list[int], bitmap: np.ndarray):
    """Word count of a text, and its runs whose minimum is in the bitmap."""

    def build():
        finder = WordFinder(SEPARATORS, fold_case=True)

        def work(texts: list[bytes]) -> pa.Array:
            words = finder.find(texts)
            runs: list[list[dict]] = [[] for _ in texts]
            split: dict[int, list[bytes]] = {}
            for length in lengths:
                minima, starts = run_minima(words, length)
                slots = minima & np.uint64((1 << BITMAP_BITS) - 1)
                starts = starts[(bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                owners = np.searchsorted(words.first, starts, side="right") - 1
                for owner, start in zip(owners.tolist(), (starts - words.first[owners]).tolist()):
                    if owner not in split:
                        split[owner] = _WORD.findall(texts[owner].lower())
                    runs[owner].append(_run(split[owner], start, length))
            return pa.StructArray.from_arrays([pa.array(np.diff(words.first)), pa.array(runs, _RUNS)], ["n_words", "runs"])

        return work

    return text_function(build, "struct<n_words:bigint,runs:array<struct<start:int,length:int,words:string>>>")


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the sorted ``(start, stop)`` spans."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["total"] + F.greatest(s["stop"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("total"),
            F.greatest(a["reach"], s["stop"]).alias("reach"),
        ),
        lambda a: a["total"],
    )


def _benchmark_runs(benchmark: DataFrame, span_words: int, folder: str) -> tuple[DataFrame, list[int], np.ndarray]:
    """The benchmark's runs, their lengths, and the bitmap of their minima."""
    spark = benchmark.sparkSession
    benchmark.select("item_id", F.explode(_item_runs(span_words)("text")).alias("run")).select(
        "item_id", "run.length", "run.words", "run.slot"
    ).distinct().write.parquet(f"{folder}/benchmark")
    items = spark.read.parquet(f"{folder}/benchmark")
    lengths = sorted(row.length for row in items.select("length").distinct().collect())
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    pages = items.groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    for page in pages.collect():  # at most 2**BITMAP_BITS bits in all
        start = (page.page - 1) * _PAGE_BITS // 8
        bitmap[start : start + len(page.bits)] = np.frombuffer(page.bits, dtype=np.uint8)
    return items.select("item_id", "words"), lengths, bitmap


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span_words: int = 10) -> DataFrame:
    """How much of each row of ``docs(doc_id, text, ...)`` occurs in ``benchmark(item_id, text, ...)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared run), ``spans`` (the shared
    runs as word positions, stop exclusive) and ``items`` (ids of the benchmark texts that share a run).
    A row without words has none; repeated rows each get their result; a benchmark text
    without an id marks words but is not listed. With an empty benchmark nothing is hit.
    """
    folder = new_workspace(docs.sparkSession, "overlap")
    items, lengths, bitmap = _benchmark_runs(benchmark, span_words, folder)
    found = _candidate_runs(lengths, bitmap)("text")
    row = F.monotonically_increasing_id().alias("row")
    docs.select(row, "doc_id", found.alias("found")).select("row", "doc_id", "found.*").write.parquet(f"{folder}/documents")
    scanned = docs.sparkSession.read.parquet(f"{folder}/documents")
    hits = (
        scanned.select("row", F.explode("runs").alias("run"))
        .select("row", "run.*")
        .join(items, "words")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    item_type = hits.schema["items"].dataType.simpleString()
    return scanned.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast(item_type)).alias("items"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, span_words: int = 10) -> DataFrame:
    """``docs`` without the rows that share a run of ``span_words`` words with ``benchmark``.

    Rows that the bitmap clears are passed on where they are read. Only the others are set aside
    and joined, so the texts are not shuffled.
    """
    folder = new_workspace(docs.sparkSession, "overlap")
    items, lengths, bitmap = _benchmark_runs(benchmark, span_words, folder)
    runs = _candidate_runs(lengths, bitmap)("text")["runs"]
    document = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    suspects = docs.select(document, runs.alias("runs")).where(F.size("runs") > 0)
    suspects.select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(f"{folder}/suspects")
    suspects = docs.sparkSession.read.parquet(f"{folder}/suspects")
    hits = suspects.select("row", F.explode("runs.words").alias("words")).join(items, "words", "leftsemi")
    return docs.where(F.size(runs) == 0).unionByName(suspects.join(hits, "row", "leftanti").select("document.*"))
