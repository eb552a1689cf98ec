"""Near duplicates by SimHash, linked through segment bit counts.

A fingerprint has 64 bits; bit ``i`` is set if it is set in more than half of the text's
shingle hashes. To find all fingerprints within a few bits of each other, each one is mapped
to the vector of its segments' bit counts. Flipping one bit moves that vector by one step, so
the Manhattan distance between two vectors never exceeds the number of differing bits. The
vectors are points of an integer grid: two points within distance ``2 r`` have a common grid
point within ``r`` of both, so each fingerprint enters the cells around its point and an equality join
on the cell finds every pair in range. The pairs are then verified bit by bit.

Copies of one text share a fingerprint and are joined once, as a class. A fingerprint has a
bounded number of neighbours, so large groups of near copies give links in proportion to
their size. Groups are the connected components of the links.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.texts import text_function
from spendlens.plans.workspace import new_workspace

SEED = 42
SEGMENT_BITS = 4
_SEGMENTS = 64 // SEGMENT_BITS
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()
        n = max(len(words) - shingle_words + 1, min(len(words), 1))
        columns = [words[k : k + n] for k in range(min(shingle_words, len(words)))]
        hashes += [xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in zip(*columns)]
        counts.append(n)
    total = np.array(counts, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), total) * 256
    parts = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    result = np.zeros((len(texts), 8), dtype=np.uint8)
    for k in range(8):
        seen = np.bincount(owner + parts[:, k], minlength=len(texts) * 256).reshape(-1, 256)
        result[:, k] = np.packbits(2 * (seen @ _BYTE_BITS) > total[:, None], axis=1, bitorder="little")[:, 0]
    return result.view("<i8")[:, 0]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased. A text
    shorter than one shingle is a single shingle; a text without words (or null) gives 0.
    """

    def build():
        return lambda texts: pa.array(_fingerprints(texts, shingle_words), pa.int64())

    return text_function(build, "long")(text)


def _bit_counts(value: Column) -> Column:
    """Bit count of every segment, each held in the four bits of its segment."""
    ones = F.lit(0x1111111111111111)
    places = [F.shiftrightunsigned(value, k).bitwiseAND(ones) for k in range(SEGMENT_BITS)]
    return reduce(add, places)


def _cells(value: Column, radius: int) -> Column:
    """The grid points within ``radius`` steps of the fingerprint's point, as packed vectors."""
    # Every count is raised by ``radius`` so that steps down never borrow from the next segment;
    # the top segment is lowered by 8 so that the packed vector stays a signed long.
    center = _bit_counts(value) + F.lit(radius * 0x1111111111111111 - (1 << 63))
    moves = {0}
    for _ in range(radius):
        moves |= {m + sign * (1 << SEGMENT_BITS * k) for m, sign, k in product(moves, (1, -1), range(_SEGMENTS))}
    return F.transform(F.array(*[F.lit(m) for m in sorted(moves)]), lambda move: center + move)


def links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fingerprint``) that differ in at most ``max_bits`` bits."""
    radius = (max_bits + 1) // 2
    if not 0 <= radius <= 2:
        raise ValueError("max_bits must be from 0 to 4")
    cells = fingerprints.select("fingerprint", F.explode(_cells(F.col("fingerprint"), radius)).alias("cell"))
    # Spark judges the cells by the size of the fingerprints, which are many times fewer. Without the
    # hint it may broadcast them all, through the driver's memory.
    a, b = cells.alias("a").hint("merge"), cells.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return (
        a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits``
    differing bits, the row itself included. Repeated rows stay, each with the same result.
    Rows with a null ``doc_id`` take part; the component is null if none of its rows has an id.
    Other columns are ignored.
    """
    keyed = docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    return _grouped(keyed, max_bits, F.col("doc_id")).withColumnRenamed("group", "component_id")


def _grouped(keyed: DataFrame, max_bits: int, first: Column) -> DataFrame:
    """``keyed`` with ``group``: the smallest ``first`` of the row's component."""
    spark = keyed.sparkSession
    folder = new_workspace(spark, "simhash")
    keyed.write.parquet(f"{folder}/fingerprints")
    keyed = spark.read.parquet(f"{folder}/fingerprints")
    keyed.groupBy("fingerprint").agg(F.min(first).alias("first")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    found = connected_components(links(classes, max_bits), f"{folder}/components")
    # Fingerprints without links are components of their own. These tables grow with the documents, so none is
    # broadcast through the driver's memory, as small as their files may be.
    member = classes.hint("merge").join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    groups = member.groupBy("component").agg(F.min("first").alias("group"))
    member.hint("merge").join(groups, "component").select("fingerprint", "group").write.parquet(f"{folder}/groups")
    return keyed.hint("merge").join(spark.read.parquet(f"{folder}/groups"), "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows are told apart by their whole content: identical rows count as one, and rows that
    share a ``doc_id`` but not their text are judged each by its own text. Null ids come last.
    """
    content = F.xxhash64(*[F.col(f"`{name}`") for name in docs.columns])
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), content.alias("content"))
    keyed = docs.select(row.alias("row"), fingerprint("text", shingle_words).alias("fingerprint"))
    kept = _grouped(keyed, max_bits, F.col("row")).select("group.id", "group.content").distinct()
    document = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), content.alias("content"))
    same = F.col("d.id").eqNullSafe(F.col("k.id")) & (F.col("d.content") == F.col("k.content"))
    return (
        document.alias("d")
        .join(kept.alias("k"), same, "leftsemi")
        .dropDuplicates(["id", "content"])
        .select("document.*")
    )
