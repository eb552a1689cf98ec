"""Every job over the odd tables against a plain computation, and over empty tables."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import pytest

from spendlens.llm import jobs

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {code: code + 32 for code in range(65, 91)}
PATTERNS = {
    "assign": re.compile(r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(r"AKIA([A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
SHORTEST = {"assign": 8, "access": 12, "hex": 32}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, odd):
    return [tuple(row) for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def rows_of(found):
    return Counter(map(tuple, found.collect()))


def test_secrets(spark, odd, documents):
    expected = Counter()
    for doc_id, text in documents:
        spans = []
        for place, (kind, pattern) in enumerate(PATTERNS.items()):
            spans += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text or "") if len(m[m.lastindex]) >= SHORTEST[kind]]
        counts = Counter(kind for _, _, kind, _ in spans)
        digest = sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
        expected[doc_id, counts["assign"], counts["access"], counts["hex"], digest] += 1
    found = jobs.document_secrets(spark, odd)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert rows_of(found.drop("spans")) == expected


def test_benchmark_overlap(spark, odd, documents):
    words_of = lambda text: LETTERS.findall((text or "").translate(CAPITALS))
    windows = {}
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = words_of(text)
        for i in range(max(len(words) - 9, 1) if words and item is not None else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    sizes = {len(window) for window in windows}
    expected = Counter()
    for doc_id, text in documents:
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected[doc_id, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)] += 1
    found = jobs.contaminated_documents(spark, odd)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows_of(found) == expected


def test_quality_measures(spark, odd, documents):
    expected = Counter()
    for doc_id, text in documents:
        words = BLANKS.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if BLANKS.search(line))
        symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed] += 1
    found = jobs.document_quality(spark, odd)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert found.columns[:8] == names and found.where("kept is null or (kept and base_failed)").isEmpty()
    assert rows_of(found.select(names[:-1])) == expected


def test_shards(spark, odd, documents):
    rows = jobs.document_shards(spark, odd).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len(b) + 1, zlib.crc32(b)) for i, b in encoded)
    for shard, group in itertools.groupby(sorted(rows, key=lambda r: (r.shard, r.slot)), key=lambda r: r.shard):
        slots, grown = zip(*((r.slot, r.grown_shard) for r in group))
        assert 0 <= shard < 8 and slots == tuple(range(len(slots))) and set(grown) <= {shard, 8}
    assert len({(r.doc_id, r.shard, r.grown_shard) for r in rows}) == len({r.doc_id for r in rows})


@pytest.fixture(scope="module")
def no_rows(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_secrets, jobs.document_groups, jobs.contaminated_documents, jobs.document_shards, jobs.document_quality,
        jobs.document_toxicity, jobs.page_texts, jobs.document_languages, jobs.first_passages,
        pytest.param(jobs.document_pieces, marks=pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")),
    ],
)
def test_no_rows_give_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []
