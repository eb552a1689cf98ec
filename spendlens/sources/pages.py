"""Decoding of landed API pages (``raw_pages``) into records.

A *sequence* is what one run read for one key: ``(run_id, member_id)`` for expense
pages and ``run_id`` alone (``member_id`` null) for the roster. Within a sequence,
reading stops at the first *terminal* page: a status other than 200, a blank body,
invalid JSON, or a ``dados`` member that is absent, null, not an array or empty.
Pages numbered below it are kept; the terminal page and everything after it are not.

JSON is parsed once per page into Spark's VARIANT type (``try_parse_json``), which
keeps the difference between an absent key and an explicit null and exposes numbers
with their digits; all of it runs in the JVM. A sequence holds what one run read
for one member, so even the busiest member's pages are spread over the runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import is_blank

SEQUENCE = ["run_id", "member_id"]
PAGE_KEY = ["run_id", "member_id", "page"]

# Reasons why reading a sequence stopped (see ``stop_reason``).
BLANK = "blank"
INVALID_JSON = "invalid_json"
NO_RECORDS = "no_records"
NO_STOP = "none"

BODY_END = "end_of_landed_body"

# A document code written as a number that a parsed record would not keep digit for digit: one with a
# fraction or an exponent, or with more digits than a decimal holds.
LONG_CODE = (
    r'("codDocumento"\s*:\s*)'
    r"(-?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|[1-9][0-9]{38,}))(?=\s*[,}])"
)


def stop_reason(status: Column, body: Column, parsed: Column, dados: Column) -> Column:
    """Why a page is terminal, or null when it is not."""
    return (
        F.when(status.isNull() | (status != 200), F.concat(F.lit("http_"), F.coalesce(status.cast("string"), F.lit("null"))))
        .when(is_blank(body), F.lit(BLANK))
        .when(parsed.isNull(), F.lit(INVALID_JSON))
        .when(dados.isNull() | (F.size(dados) == 0), F.lit(NO_RECORDS))
    )


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Adds ``dados`` (array of VARIANT records), ``reason`` and ``terminal``, and drops the body text."""
    # The parser ignores text after the first value. With the body inside a larger object, the
    # mark behind it is reached only if the whole body is one value.
    body = F.regexp_replace("body", LONG_CODE, '$1"$2"')
    whole = F.concat(F.lit('{"body":'), body, F.lit(f',"{BODY_END}":1}}'))
    complete = F.try_variant_get(F.col("_whole"), f"$.{BODY_END}", "int").isNotNull()
    # Of a key that an object repeats, the last value counts, as in most JSON readers.
    raw_pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (
        raw_pages.withColumn("_whole", F.try_parse_json(whole))
        .withColumn("_parsed", F.when(complete, F.try_variant_get(F.col("_whole"), "$.body", "variant")))
        .withColumn("dados", F.try_variant_get(F.col("_parsed"), "$.dados", "array<variant>"))
        .withColumn("reason", stop_reason(F.col("status"), F.col("body"), F.col("_parsed"), F.col("dados")))
        .withColumn("terminal", F.col("reason").isNotNull())
        .drop("_whole", "_parsed", "body")
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, member_id, page): the copy with the latest ``fetched_at``.

    Identical copies count once. Among copies fetched at the same time status 200 comes first, then
    the greatest status, body and error. ``member_id`` null (the roster) is a key value of its own.
    """
    w = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("fetched_at").desc_nulls_last(),
        F.coalesce(F.col("status") == 200, F.lit(False)).desc(),
        F.col("status").desc_nulls_last(),
        F.col("body").desc_nulls_last(),
        F.col("error").desc_nulls_last(),
    )
    return (
        pages.withColumn("_copy", F.row_number().over(w))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def pages_with_stops(raw_pages: DataFrame, in_order: bool = False) -> DataFrame:
    """Deduplicated, classified pages with their sequence's stop page and a ``kept`` flag.

    The pages are partitioned by sequence once. Deduplication, the parse and the search for the
    first terminal page all work on that partitioning, so each page is read, moved and
    parsed a single time. The partition count is explicit so that adaptive execution keeps the parse, the
    heaviest step, spread out. The body text is not carried on; ``dados`` holds the parsed records.
    With ``in_order`` a partition holds neighbouring runs, so that writing them by run makes few files.
    """
    n = int(raw_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = raw_pages.repartitionByRange if in_order else raw_pages.repartition
    pages = parse_pages(latest_pages(spread(n, *SEQUENCE)))
    first = F.min(F.when(F.col("terminal"), F.struct("page", "reason"))).over(Window.partitionBy(*SEQUENCE))
    return (
        pages.withColumn("_stop", first)
        .withColumn("stop_page", F.col("_stop.page"))
        .withColumn("stop_reason", F.col("_stop.reason"))
        .withColumn("kept", F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
        .drop("_stop")
    )


def records_of(pages: DataFrame) -> DataFrame:
    """One row per element of ``dados`` of every kept page: keys, ``pos``, ``fetched_at``, ``record``."""
    return pages.filter("kept").select(
        "run_id", "member_id", "page", "fetched_at", F.posexplode("dados").alias("pos", "record")
    )


def page_records(raw_pages: DataFrame) -> DataFrame:
    """Records of the kept pages of landed (raw) pages."""
    return records_of(pages_with_stops(raw_pages))


def _field(name: str, type_: str = "string") -> Column:
    return F.try_variant_get(F.col("record"), f"$.{name}", type_)


def _has(name: str) -> Column:
    return _field(name, "variant").isNotNull()


def expense_fields(records: DataFrame, keep_record: bool = False) -> DataFrame:
    """The fields the loader reads from expense records.

    ``doc_code`` is the code as text (a JSON number keeps its digits), ``amount`` is
    rounded half up to cents. With ``keep_record`` the VARIANT record is kept too.
    """
    cols = [
        "run_id", "member_id", "page", "pos", "fetched_at",
        _field("codDocumento").alias("doc_code"),
        _field("dataDocumento").alias("date_text"),
        _field("valorDocumento", "decimal(18,2)").alias("amount"),
        _field("tipoDespesa").alias("category"),
    ]
    return records.filter(F.col("member_id").isNotNull()).select(*cols, *(["record"] if keep_record else []))


def roster_fields(records: DataFrame, keep_record: bool = False) -> DataFrame:
    """The fields the loader reads from roster records, with presence flags for optional keys."""
    cols = [
        "run_id", "page", "pos", "fetched_at",
        _field("id", "bigint").alias("id"),
        _field("nome").alias("name"), _has("nome").alias("has_name"),
        _field("siglaPartido").alias("party"), _has("siglaPartido").alias("has_party"),
        _field("siglaUf").alias("state"), _has("siglaUf").alias("has_state"),
    ]
    return records.filter(F.col("member_id").isNull()).select(*cols, *(["record"] if keep_record else []))


def expense_records(raw_pages: DataFrame, keep_record: bool = False) -> DataFrame:
    """Decoded records of the kept expense pages of landed pages."""
    return expense_fields(page_records(raw_pages.filter(F.col("member_id").isNotNull())), keep_record)


def roster_records(raw_pages: DataFrame, keep_record: bool = False) -> DataFrame:
    """Decoded records of the kept roster pages of landed pages."""
    return roster_fields(page_records(raw_pages.filter(F.col("member_id").isNull())), keep_record)


def supplier_name() -> Column:
    """Supplier named by an expense record kept as ``record``."""
    return _field("nomeFornecedor")
