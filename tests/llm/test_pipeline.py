"""The corpus pipeline over a small folder of tables. All texts, labels and secrets are made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = "river stone light market garden winter paper silver window bridge yellow engine".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, document string, row string, words string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


def write_tables(spark, folder, docs, items, labels):
    rows = [(i, text, "en", None, None if text is None else len(text), "x", None, "y") for i, text in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def run_stages(spark, folder):
    """Ids and texts that each stage but the last keeps, and the rows of the last."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, folder)
        assert result.schema.names == docs.schema.names
        result.write.parquet(f"{folder}/kept{number}")
        docs = spark.read.parquet(f"{folder}/kept{number}")
        kept.append({row.doc_id: row.text for row in docs.collect()})
    return kept, corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()


def test_every_stage_decides_on_what_it_is_given(spark, tmp_path):
    docs = [(i, prose(i) + (" vile" if i % 4 == 0 else "")) for i in range(300)]
    item, key = prose(900, 20), "password=abcd1234efgh"
    docs += [(301, docs[1][1]), (301, docs[1][1]), (302, f"{prose(901)} {item}"), (303, f"{prose(902)} {key}"), (304, None), (305, ""), (None, prose(903))]
    labels = [(i, None, int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1), (1, 1, None)]
    folder = write_tables(spark, tmp_path, docs, [("b1", item), (None, None)], labels)
    (polite, distinct, clean, masked), encoded = run_stages(spark, folder)
    usual = {i for i in range(300) if i % 4}
    assert set(polite) == usual | {301, 302, 303, 304, 305, None}
    assert set(distinct) == usual | {302, 303, 304, None}  # 305 has no words, as 304
    assert set(clean) == set(distinct) - {302}
    assert set(masked) == set(clean) and masked[303] == f"{prose(902)} [secret]" and masked[304] is None
    assert all(masked[i] == clean[i] for i in clean if i != 303)
    assert {row.doc_id for row in encoded} == set(masked) and all(bool(row.ids) == bool(masked[row.doc_id]) for row in encoded)
    assert all(row.decoded == (masked[row.doc_id] or "") for row in encoded)


def test_empty_tables_pass_through(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], [], [])
    kept, encoded = run_stages(spark, folder)
    assert kept == [{}] * 4 and encoded == []
    assert corpus_pipeline.run(spark, folder).select(F.count("*")).first()[0] == 0
