"""The text operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and returns one row per document (or page) with the
facts that downstream checks compare: counts, digests and decisions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.ranking import positions
from spendlens.llm.decontamination import benchmark_overlap
from spendlens.llm.languages import language, language_profiles
from spendlens.llm.quality import fails_rules, text_quality, trust_weights
from spendlens.llm.page_text import page_text
from spendlens.llm.periodic import strongest, without_repetition
from spendlens.llm.pieces import encode_pieces
from spendlens.llm.repeats import without_repeated_passages
from spendlens.llm.secret_scan import KINDS, RANDOM, labelled_strings, secret_spans, train_models
from spendlens.llm.shard_tree import balanced_tree, shard_of, with_new_shard
from spendlens.llm.simhash import near_duplicate_groups
from spendlens.llm.toxicity import ToxicityModel, toxicity, train_toxicity
from spendlens.plans.workspace import new_workspace
from spendlens.sources.tables import table_path

#: Toxicity from which a document is rejected.
TOXIC_FROM = 0.7
#: File of the tokenizer's model inside the folder of tokenizers.
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8
#: Trusted documents that the quality model learns from, a bound that lets every task know them.
MAX_TRUSTED = 20_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans.

    The character models are trained on strings made from the documents themselves.
    """
    docs = _table(spark, tables_dir, "documents")
    ratios = train_models(labelled_strings(docs))
    # The scan is costly, so it is kept from being repeated for every column that uses it.
    found = docs.select("doc_id", secret_spans("text", ratios).alias("spans")).withColumn("spans", F.explode(F.array("spans")))
    kinds = F.array(*map(F.lit, KINDS))
    named = lambda span: F.concat_ws(":", F.element_at(kinds, span["kind"] + 1), span["start"], span["stop"])
    joined = lambda spans: F.array_join(F.transform(spans, named), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda span: span["kind"] != KINDS.index(RANDOM))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and a digest of those items."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    found = encode_pieces(_table(spark, tables_dir, "documents"), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("stops", F.lit(-1)), F.lit(0)).alias("n_bytes"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document and its place there, and where it would go with one more shard."""
    tree = balanced_tree(SHARDS)
    placed = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", tree).alias("shard"),
        shard_of("doc_id", with_new_shard(tree)).alias("grown_shard"),
    )
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    numbered = positions(placed, order, partition_by=["shard"], name="slot", start=0)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _threshold(scored: DataFrame, labels: DataFrame, steps: int = 1_000) -> float:
    """Lowest score that parts documents labelled good from bad ones best, in steps of ``1 / steps``.

    The share of good documents kept plus the share of bad ones dropped is largest there. Without
    labels of both kinds every document is kept.
    """
    step = F.floor(F.col("score") * steps)
    bins = scored.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").groupBy(step.alias("step")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    rows = sorted(bins.collect())  # scores lie within about 20 of zero, which bounds the bins
    good, bad = sum(row.good for row in rows), sum(row.bad for row in rows)
    if not good or not bad:
        return float("-inf")
    best, at, lost, dropped = 1.0, float("-inf"), 0, 0
    for row in rows:
        lost, dropped = lost + row.good, dropped + row.bad
        if (good - lost) / good + dropped / bad > best:
            best, at = (good - lost) / good + dropped / bad, (row.step + 1) / steps
    return at


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept.

    The trusted texts are documents labelled good, at most ``MAX_TRUSTED`` of them, picked by a hash
    of their id; the corpus counts cover every document. Documents that pass the counting rules are
    kept if their likeness to trusted texts reaches the threshold that the labels give.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id", F.lit(True).alias("good")).distinct()
    picked = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
    marked = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left")
    weights = trust_weights(marked.select("text", F.coalesce("good", F.lit(False)).alias("trusted")))
    folder = new_workspace(spark, "quality")
    docs.select("doc_id", text_quality("text", weights).alias("m")).select("doc_id", "m.*").write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn("base_failed", fails_rules())
    least = _threshold(measured.where("not base_failed"), labels)
    judged = measured.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))
    return judged.select(*[name for name in judged.columns if name != "score"], "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Model trained on the labels outside the held-out third."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return train_toxicity(docs, labels.where(_fold(3) != 1))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the held-out third."""
    score = toxicity("text", toxicity_model(spark, tables_dir))
    scored = _table(spark, tables_dir, "documents").select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return _table(spark, tables_dir, "pages").select("page_id", "url", page_text("html").alias("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from profiles that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    profiles = language_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def first_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stay once passages of 20 words found earlier are removed, as a digest."""
    found = without_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text of ``docs(doc_id, text)``: their number, the strongest one, and digests.

    One digest covers all runs, the other the text without its repetitions.
    """
    found = docs.select("doc_id", without_repetition("text").alias("r")).select("doc_id", "r.runs", "r.text", strongest("r.runs").alias("top"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
