"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything its predecessor kept. All
but the last return the columns of ``documents``; the last returns the encoded texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import jobs
from spendlens.llm.decontamination import without_benchmark_passages
from spendlens.llm.pieces import encode_pieces
from spendlens.llm.secret_scan import labelled_strings, masked, secret_spans, train_models
from spendlens.llm.simhash import without_near_duplicates
from spendlens.llm.toxicity import toxicity
from spendlens.plans.workspace import new_workspace
from spendlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    return docs.where(toxicity("text", jobs.toxicity_model(spark, tables_dir)) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts and ``n_chars`` brought up to date."""
    spans = secret_spans("text", train_models(labelled_strings(docs)))
    clean = docs.withColumn("text", masked(F.col("text"), spans))
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", length)
    return clean


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every text, with the byte of the text at which each piece ends, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    return encode_pieces(docs, model).select("doc_id", "ids", "stops", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
