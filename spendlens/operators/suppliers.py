"""Suppliers under differently spelled names, found by the pieces of three characters that names share.

The pairs come from an equality join on rare pieces only (prefix filtering): two names of the wanted similarity share so many
pieces that they cannot miss each other among their rarest ones. No pair is lost, and frequent pieces never meet.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: str) -> str:
    """Lower-case letters and digits without accents; everything between them is one space, as are both ends."""
    bare = (c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
    words = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in bare).split(" ")
    return f" {' '.join(filter(None, words))} "


def _plain(name: str) -> Column:
    def plain(names: pa.Array) -> pa.Array:
        return pa.array([None if text is None else plain_name(text) for text in names.to_pylist()], pa.string())

    return F.arrow_udf(plain, "string")(name)


def _similar(names: DataFrame, least: float) -> DataFrame:
    """Pairs ``a < b`` of distinct names (column ``plain``) with at least that similarity."""
    places = F.sequence(F.lit(1), F.length("plain") - 2)
    pieces = names.select("plain", F.array_distinct(F.transform(places, lambda i: F.substring("plain", i, F.lit(3)))).alias("pieces"))
    single = pieces.select("plain", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    common = single.groupBy("piece").agg(F.count("*").alias("uses"))
    rare = single.join(common, "piece").groupBy("plain", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "piece"))).alias("pieces"))
    # Similar names share at least this many pieces; a name has too few others to hide all of them.
    shared = F.ceil(F.col("n") * F.lit(least) - 1e-9)
    prefix = rare.select(
        "plain", "n", F.col("pieces.piece").alias("pieces"), F.explode(F.slice("pieces.piece", F.lit(1), (F.col("n") - shared + 1).cast("int"))).alias("piece")
    )
    a, b = prefix.alias("a"), prefix.alias("b")
    close = F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * F.lit(least) - 1e-9
    both = F.size(F.array_intersect("a.pieces", "b.pieces"))
    return (
        a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.plain") < F.col("b.plain")) & close)
        .select(F.col("a.plain").alias("a"), F.col("b.plain").alias("b"), both.alias("both"), (F.col("a.n") + F.col("b.n")).alias("n"))
        .select("a", "b", (F.col("both") / (F.col("n") - F.col("both"))).alias("similarity"))
        .where(F.col("similarity") >= least)
        .distinct()
    )


def supplier_name_matches(payments: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Pairs of suppliers in ``payments(supplier, total, ...)`` whose names share most of their pieces.

    ``similarity`` is the number of shared pieces over the number of all. Names that differ only in case, accents or separators have
    similarity 1. A missing name, or one without a letter or digit, has no partner.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    known = payments.where("supplier is not null").select("supplier", "total", _plain("supplier").alias("plain")).where(F.length("plain") > 2)
    names = known.select("plain").distinct()
    same = names.select(F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(1.0).alias("similarity"))
    side = lambda name: known.select(F.col("plain").alias(name), F.struct("supplier", "total").alias(f"_{name}"))
    pairs = _similar(names, min_similarity).unionByName(same).join(side("a"), "a").join(side("b"), "b")
    # Of a pair with equal plain names both orders occur; one stays.
    pairs = pairs.where((F.col("a") != F.col("b")) | (F.col("_a.supplier") < F.col("_b.supplier")))
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return pairs.select(
        first["supplier"].alias("supplier_a"), second["supplier"].alias("supplier_b"), "similarity",
        first["total"].alias("total_a"), second["total"].alias("total_b"),
    )
