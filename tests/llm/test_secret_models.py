"""The character models judge a token alike whatever the size of the corpus. All keys and names are made up for the test."""

import random
import statistics
import string

from spendlens.llm.secret_scan import CHANCE, labelled_strings, train_models

WORDS = "report index Market value house price update series annual Number Garden window data2024 setting".split()


def mean_ratio(token, table):
    return sum(table[128 * ord(a) + ord(b)] for a, b in zip(token, token[1:])) / (len(token) - 1)


def test_scores_hardly_depend_on_the_sample(spark):
    rnd = random.Random(6)
    texts = [(i, " ".join(rnd.choices(WORDS, k=60))) for i in range(1_500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    small, large = (train_models(labelled_strings(docs, n)) for n in (60, 1_500))
    keys = ["".join(rnd.choices(string.ascii_letters + string.digits, k=40)) for _ in range(50)]
    names = ["annual_report_index_house", "NumberGardenWindowSetting"]
    assert all(abs(mean_ratio(key, small) - mean_ratio(key, large)) < 0.3 for key in keys)
    # Chance makes some keys look ordinary; most do not.
    assert statistics.median(mean_ratio(key, large) for key in keys) > 2.4
    for name in names:
        assert max(mean_ratio(name, small), mean_ratio(name, large)) < 2.4
    assert 0 < CHANCE < 1


def test_no_examples_give_no_evidence(spark):
    table = train_models(spark.createDataFrame([], "string string, random boolean"))
    assert set(table) == {0.0}
