"""Bitmaps of document codes: which stored batches may hold some incoming code.

Every code sets ``HASHES`` bits of its batch's bitmap. A batch whose bitmap lacks one of a code's bits
cannot hold the code, so it need not be read. With ``BITS_PER_CODE`` bits for each code, a batch is
opened in vain for about 6 in a million codes that it does not hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 8
BITS_PER_CODE = 32
#: Bits of the smallest bitmap, as a power of two: one bucket of Spark's bitmap functions.
_LEAST_BITS = 15


def _places(code: Column, bits: Column) -> Column:
    """The bits that a code sets in a bitmap of ``2**bits`` bits."""
    mask = F.pow(F.lit(2.0), bits).cast("long") - 1
    return F.array(*[F.xxhash64(code, F.lit(i)).bitwiseAND(mask) for i in range(HASHES)])


def code_bitmap(rows: DataFrame, batch: str, key: str = "doc_id") -> DataFrame:
    """The bitmap of the codes in ``rows``, in buckets: ``batch``, ``bits`` (its size as a power of two), ``bucket``, ``bitmap``."""
    bits = max((rows.count() * BITS_PER_CODE - 1).bit_length(), _LEAST_BITS)
    place = rows.select(F.explode(_places(F.col(key), F.lit(bits))).alias("place"))
    return (
        place.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
        .select(F.lit(batch).alias("batch"), F.lit(bits).alias("bits"), "bucket", "bitmap")
    )


def batches_holding(codes: DataFrame, bitmaps: DataFrame, key: str = "doc_id") -> DataFrame:
    """The batches of ``bitmaps`` that may hold one of ``codes``: never too few."""
    # There are as many sizes as powers of two between the smallest and the largest batch.
    sizes = bitmaps.select("bits").distinct()
    asked = codes.select(F.col(key).alias("code")).distinct().crossJoin(F.broadcast(sizes))
    places = asked.select("code", "bits", F.explode(_places(F.col("code"), F.col("bits"))).alias("place")).select(
        "code", "bits", F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit")
    )
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, cast(bit % 8 as int)) & 1") == 1
    found = places.join(bitmaps, ["bits", "bucket"]).withColumn("byte", byte).where(is_set)
    return found.groupBy("batch", "code").agg(F.count("*").alias("n")).where(F.col("n") == HASHES).select("batch").distinct()
