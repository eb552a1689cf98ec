"""Text operators against brute force and planted cases. All texts, secrets and labels are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import components, decontamination, languages, page_text, pieces, quality, quotations, secret_scan, shard_tree, simhash, toxicity

SCHEMA = "doc_id long, text string, fingerprint string, row string, key string"
WORDS = "river stone light market garden winter paper silver window bridge yellow engine".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", None, "y") for i, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "One", "One two", "é ñ 漢字 ▁ x y", "a" * 70_000, "same same same same same same"]


def test_fingerprints_and_groups_equal_brute_force(spark):
    base = sentence(1, 400)
    texts = [*ODD, base, base, *(f"{base} tail{i}" for i in range(6)), sentence(2, 30), ""]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = (text or "").lower().split(" ") if text and text.strip() else []
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    docs = table(spark, texts)
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_links_equal_all_pairs_for_every_distance(spark):
    rng = random.Random(5)
    near = [0, 2**64 - 1, *(1 << b for b in range(0, 64, 7)), *(rng.getrandbits(64) for _ in range(20))]
    near += [x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in near]
    signed = sorted({x - (x >> 63 << 64) for x in near})
    prints = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    for bits in (1, 2, 3):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        assert {tuple(r) for r in simhash.links(prints, bits).collect()} == expected


def test_links_are_joined_without_a_broadcast(spark, tmp_path, capsys):
    """A small file of fingerprints has many times more cells, too many for one process."""
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    simhash.links(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_joined_without_a_broadcast(spark, tmp_path, capsys):
    """All tables of the grouping grow with the documents, so none may pass through one process."""
    spark.range(100).selectExpr("id AS node", "id DIV 10 AS parent").write.parquet(f"{tmp_path}/links")
    links = spark.read.parquet(f"{tmp_path}/links")
    documents = spark.range(20).selectExpr("id AS doc_id", "concat('text ', id DIV 2) AS text")
    for joined in (components._to_larger(links), components._to_smaller(links), simhash.near_duplicate_groups(documents)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_benchmark_overlap_finds_every_run(spark):
    item, short = sentence(7, 14), "tiny benchmark item"
    cut = " ".join(item.split()[2:12])
    texts = [*ODD, f"before {item.upper()} after", cut, " ".join(item.split()[:9]), f"so {short}, yes", f"{cut} and {cut}"]
    bench = spark.createDataFrame([("b1", item), ("b2", short), ("b2", short), ("b3", None), ("b4", ""), (None, "one two")], "item_id string, text string")
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.benchmark_overlap(docs, bench).collect()}
    n = len(ODD)
    assert [got[i] for i in range(n)] == [(0, [])] * 4 + [(2, [])] + [(0, [])] * 3
    assert [got[i] for i in range(n, n + 5)] == [(14, ["b1"]), (10, ["b1"]), (0, []), (3, ["b2"]), (20, ["b1"])]
    clean = decontamination.without_benchmark_passages(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (hit, _) in got.items() if not hit}
    assert decontamination.without_benchmark_passages(docs, bench.limit(0)).count() == len(texts)


def test_secrets_are_found_where_they_stand(spark):
    secret = "xJ2kL9mQ4vR7tY1wZ5bN8cF3aP6sD0gH"
    texts = [*ODD, f"é😀 Api_Key: 'abcd1234-x' and AKIA{'B' * 12} or AKIAshort", f"{'0a' * 16} password=short", f"see {secret} there"]
    docs = table(spark, texts)
    # The corpus has capitals, as texts do; a character that it never shows says nothing about a token.
    corpus = [sentence(i, 80).title() if i % 2 else sentence(i, 80) for i in range(20)]
    strings = secret_scan.labelled_strings(table(spark, corpus))
    spans = secret_scan.secret_spans("text", secret_scan.train_models(strings))
    got = docs.select("doc_id", spans.alias("s"), secret_scan.masked(F.col("text"), spans).alias("m"))
    rows = {r.doc_id: r for r in got.collect()}
    found = [[(secret_scan.KINDS[s.kind], texts[i][s.start : s.stop]) for s in rows[i].s] for i in range(len(texts))]
    assert found[len(ODD) :] == [
        [("assign", "Api_Key: 'abcd1234-x"), ("access", "AKIA" + "B" * 12)],
        [("hex", "0a" * 16)],
        [("random", secret)],
    ]
    assert rows[0].m is None and rows[1].m == "" and rows[len(texts) - 1].m == "see [secret] there"


def test_pieces_equal_the_library_and_cover_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "  two  spaces ", "line\nbreak\ttab <s> 😀", sentence(3, 200)]
    for row in pieces.encode_pieces(table(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        starts = [0, *row.stops][: len(row.stops)]
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, row.stops)) == text.encode()


def test_compiled_character_map_equals_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    mapped = model + rules
    library = sentencepiece.SentencePieceProcessor(model_proto=mapped)
    texts = ["ｱｲｳ ﾊﾟ ①  ﬁ", "  x  ", "™ ½", "", "é a b"]
    ids, stops, first = pieces.PieceEncoder(mapped).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == library.encode(texts)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree.balanced_tree(8)
    grown = shard_tree.with_new_shard(tree)
    rows = spark.range(8_000).select(shard_tree.shard_of("id", tree).alias("a"), shard_tree.shard_of("id", grown).alias("b")).collect()
    assert all(r.b in (r.a, 8) for r in rows)
    assert all(850 < sum(r.a == s for r in rows) < 1_150 for s in range(8)) and 750 < sum(r.b == 8 for r in rows) < 1_030
    heavy = [s._replace(weight=3.0) if s.shard == 5 else s for s in tree]
    moved = spark.range(4_000).select(shard_tree.shard_of("id", tree).alias("a"), shard_tree.shard_of("id", heavy).alias("b")).where("a != b")
    assert moved.where("b < 4").isEmpty()  # nothing moves into the region whose weight stayed


def test_quality_measures_and_scores(spark):
    text = "a b c x\n\na b c y\na b c y\n# $ %"
    docs = table(spark, [*ODD, text, sentence(4, 100)]).withColumn("trusted", F.col("doc_id") == len(ODD) + 1)
    weights = quality.trust_weights(docs)
    got = {r.doc_id: r.m for r in docs.select("doc_id", quality.text_quality("text", weights).alias("m")).collect()}
    m = got[len(ODD)]
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (15, 15, 3, 1, 11)
    assert got[0] == got[1] == got[2] and got[0].n_words == 0 and got[0].score == 0
    assert got[len(ODD) + 1].score == max(x.score for x in got.values())


def test_toxicity_generalises_to_unseen_texts(spark):
    texts = [sentence(i, 40) + (" vile" if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity("text", model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    ending = [("vileness and more",), ("river and more",)]  # a form that no text had
    found = spark.createDataFrame(ending, "text string").select(toxicity.toxicity("text", model)).collect()
    assert found[0][0] > found[1][0]
    empty = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r[0] for r in table(spark, ODD).select(toxicity.toxicity("text", empty)).collect()} == {0.5}


def test_languages_are_told_apart(spark):
    first, second = "the quick brown fox jumps over lazy dogs".split(), "ein schnelles braunes tier springt weit über zäune".split()
    rows = [(i, " ".join(random.Random(i).choices(first if i % 2 else second, k=12)), "en" if i % 2 else "de") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = languages.language_profiles(docs.where("doc_id < 40"))
    got = docs.select("doc_id", "lang", languages.language("text", profiles).alias("found")).where("doc_id >= 40").collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in got)
    odd = [r[0].lang for r in table(spark, [None, "", "12 !", "𝒳 漢字"]).select(languages.language("text", profiles)).collect()]
    assert odd[:3] == ["und"] * 3 and odd[3] in profiles
    assert languages.language_profiles(docs.limit(0)) == {}


def test_unrelated_words_are_nearly_orthogonal():
    words = ["".join(chr(start + k) for k in range(12)).encode() for start in range(0x4E00, 0x4E00 + 3_000, 12)]
    vectors = languages._unit(languages._Encoder().vectors(words)[0])
    cosine = (vectors @ vectors.T)[~np.eye(len(words), dtype=bool)]
    assert np.sqrt((cosine**2).mean()) < 0.05


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>One<p>Two  words<br>next", "One\n\nTwo words\nnext"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>Name<th>Sum<tr><td>Ann<td>1</table>", "Name | Sum\nAnn  | 1"),
        ("<head><title>t</title></head><div hidden>x</div><div style='display: none'>y<p>z</div>shown &amp; told", "shown & told"),
        ("<pre>a\n  b</pre><script>if (a < b) {}</script>", "a\n  b"),
        ("<div>a</div></span><div>b", "a\nb"),
        ("<html><head><title>t</title><body><p>shown", "shown"),
        ("<head><noscript><p>off</p></noscript><meta charset=utf-8>shown", "shown"),
        ("<p>area <math><mi>x</mi><annotation>tex</annotation></math> <textarea>note</textarea>", "area x note"),
        (
            f"<table><tr><td>{'word ' * 10}<td>x<tr><td>a<td>y<tr><td>{'b' * 50}<td>z</table>",
            "\n".join([f"{('word ' * 8).ljust(40)} | x", f"{'word word':40} |", f"{'a':40} | y", "b" * 50, f"{'':40} | z"]),
        ),
        ("<p>Size <select><option>S<option selected>M<option>L</select> left", "Size M left"),
        ("<select><optgroup label=g><option disabled>-<option>S</optgroup><option>M</select>", "S"),
        ("<select multiple><option>S<option>M</select>", "S\nM"),
        (None, ""),
    ],
)
def test_pages_are_laid_out(spark, html, text):
    frame = spark.createDataFrame([(html,)], "html string")
    assert frame.select(page_text.page_text("html")).first()[0] == text


def test_replies_are_linked_through_their_quotes(spark):
    rows = [
        (1, 10, "Where is the key?\n\nThanks"),
        (2, 20, "Under the mat.\n\n> Where   is the\n> KEY?"),
        (3, 30, "Found it.\n> Under the mat.\n>\n> > Where is the key?"),
        (4, 40, "> never written\nHello"),
        (5, 50, None),
        (None, 60, "> Under the mat."),
        (3, 70, "> Found it."),
    ]
    got = quotations.link_replies(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    found = {(r.message_id, r.sent): (r.parent_id, r.conversation_id, r.depth, r.text) for r in got}
    assert found[1, 10] == (None, 1, 0, "Where is the key?\n\nThanks")
    assert found[2, 20] == (1, 1, 1, "Under the mat.") and found[3, 30] == (2, 1, 2, "Found it.")
    assert found[4, 40] == (None, 4, 0, "Hello") and found[5, 50] == (None, 5, 0, "")
    assert len(got) == len(rows)


def linked(spark, rows):
    """Parent and conversation of each message."""
    got = quotations.link_replies(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    return {r.message_id: (r.parent_id, r.conversation_id) for r in got}


def test_messages_with_the_same_words_are_told_apart(spark):
    rows = []  # made-up conversations that all hold the same short answer
    for k in range(0, 300, 10):
        question = f"Is part {k} ready?"
        rows += [(k, k, question), (k + 1, 1_000 + k, f"Yes, go on\n> {question}")]
        rows.append((k + 2, 2_000 - k, f"Done with it.\n> Yes, go on\n> > {question}"))
    rows += [(400, 3_000, "Hello"), (401, 3_001, "Hello"), (402, 3_002, "Hi\n> Hello"), (403, 3_003, "Hello")]
    got = linked(spark, rows)
    assert all(got[k + 2] == (k + 1, k) and got[k + 1] == (k, k) for k in range(0, 300, 10))
    assert got[402] == (401, 401)  # nothing but time tells the greetings apart


def test_deeper_quotes_link_where_the_answered_message_is_missing(spark):
    rows = [  # made-up messages
        (1, 10, "Where is the key?"),
        (2, 20, "> Where is the key?"),
        (3, 30, "Found it.\n> Under the mat.\n> > Where is the key?"),
        (4, 40, "Good.\n> Never sent\n> > Found it.\n> > > Under the mat."),
        (5, 50, "Well?\n> > Where is the key?"),
        (6, 60, "Lost\n> Never sent\n> > Nor this"),
    ]
    assert linked(spark, rows) == {1: (None, 1), 2: (1, 1), 3: (1, 1), 4: (3, 1), 5: (2, 1), 6: (None, 6)}


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    assert simhash.near_duplicate_groups(docs).isEmpty() and simhash.without_near_duplicates(docs).isEmpty()
    assert docs.select(quality.text_quality("text", quality.trust_weights(docs.withColumn("trusted", F.lit(True))))).isEmpty()
