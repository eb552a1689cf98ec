"""Repeated passages and periodic runs against brute force. All texts are made up for the tests."""

import random
import re

import pytest

from spendlens.llm.periodic import strongest, without_repetition
from spendlens.llm.repeats import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def kept_words(rows, window):
    """The words left of every row, by comparing each window with all that start earlier."""
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    first = {}
    for doc_id, text in sorted(rows, key=lambda row: order(row[0])):
        words = words_of(text)
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), []).append((order(doc_id), i))
    result = []
    for doc_id, text in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - window + 1):
            if min(first[tuple(words[i : i + window])]) < (order(doc_id), i):
                gone.update(range(i, i + window))
        result.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=repr)


def passages(seed, window):
    rnd = random.Random(seed)
    shared = [[f"s{rnd.randrange(50)}" for _ in range(rnd.randrange(window - 2, 3 * window))] for _ in range(6)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rnd.randrange(5)):
            words += rnd.choice(shared) if rnd.random() < 0.5 else [f"w{rnd.randrange(9)}" for _ in range(rnd.randrange(2 * window))]
        rows.append((doc_id, rnd.choice([" ", "\n", "\t \x0b"]).join(words)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "naïve word " * 30), (104, rows[3][1]), (None, rows[4][1])]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("window, cell_bits", [(20, 27), (6, 16), (3, 16)])
def test_passages_that_stand_earlier_go(spark, tmp_path, window, cell_bits):
    rows = passages(window, window)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/docs")
    found = without_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"), window, cell_bits)
    assert sorted(map(tuple, found.collect()), key=repr) == kept_words(rows, window)


def test_a_full_sketch_changes_nothing(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(i, " ".join(f"x{rnd.randrange(10**6)}" for _ in range(2_000))) for i in range(150)]
    rows.append((150, rows[7][1]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    found = without_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"), cell_bits=16).where("n_removed > 0")
    assert [(r.doc_id, r.n_removed, r.text) for r in found.collect()] == [(150, 2_000, "")]


def test_rows_with_one_id_are_not_earlier_than_each_other(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "y")], "doc_id long, text string, owned string")
    docs.write.parquet(f"{tmp_path}/docs")
    found = without_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == [(1, 0), (1, 0), (2, 30)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_passages(docs, cell_bits=16).collect() == []
    assert docs.select(without_repetition("text")).collect() == []


def all_runs(words):
    """Runs by trying every period, smallest first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rnd):
    size, letters = rnd.choice([0, 1, 23, 24, 60, 200, 400]), rnd.choice([1, 2, 3, 10, 1000])
    words = [f"w{rnd.randrange(letters)}" for _ in range(size)]
    for _ in range(rnd.randrange(5) if words else 0):
        start, period = rnd.randrange(size), rnd.randrange(1, max(2, size // 4))
        for i in range(start + period, min(size, start + period * rnd.randrange(2, 9) + rnd.randrange(period))):
            words[i] = words[i - period]
    return words


def test_runs_match_trying_every_period(spark):
    rnd = random.Random(3)
    texts = [" ".join(repetitive(rnd)) for _ in range(400)] + [None, "", "one", "a b " * 5_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", without_repetition("text").alias("r")).select("*", strongest("r.runs").alias("top")).collect()
    seen = 0
    for row in rows:
        words = words_of(texts[row.doc_id])
        expected = all_runs(words) if len(words) < 5_000 else [(0, len(words), 2)]
        assert [tuple(run) for run in row.r.runs] == sorted(expected, key=lambda run: (run[0], run[2]))
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.r.text == " ".join(word for i, word in enumerate(words) if i not in gone)
        best = max(expected, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (tuple(row.top) if row.top else None) == best
        seen += len(expected)
    assert seen > 100
