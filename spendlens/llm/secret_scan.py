"""Secrets in texts: patterns, and strings that look random to two character models.

The patterns find assignments to secret names, access keys and long hexadecimal runs. Other
secrets have no fixed form, so every remaining long token is scored by two Markov models of character
pairs, one of random strings and one of ordinary identifiers; a token is reported when the first
explains it clearly better. Everything runs as built-in column expressions.

Positions count code points from 0, with the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, regular-expression group that must reach the length, and that length.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
KINDS = (*(kind for kind, *_ in PATTERNS), RANDOM)
#: Tokens that the character models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
MASK = "[secret]"

_SPANS = "array<struct<start:int,kind:int,stop:int>>"
_CODES = 128
_PRINTABLE = 95
#: Share of characters that both models leave to chance.
CHANCE = 0.01


def _nothing() -> Column:
    return F.array().cast(_SPANS)


def _found(text: Column, kind: int, pattern: str, tested: int, least: int) -> Column:
    """Spans of all matches whose group ``tested`` has ``least`` characters.

    The text between matches and the matches themselves, laid end to end, give the positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(tested)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(F.coalesce(part["match"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
        kept = F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), _nothing().alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(_nothing())


def labelled_strings(docs: DataFrame, max_docs: int = 2_000) -> DataFrame:
    """``string`` and ``random``: examples for :func:`train_models`, made from ``docs(doc_id, text)``.

    Random strings are digests of the texts written in hexadecimal and base 64. Ordinary identifiers are
    the texts' own words, alone and joined in threes by an underscore, without those that hold a secret by
    its pattern. At most ``max_docs`` documents are used, picked by a hash of their id.
    """
    picked = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked.distinct()), "doc_id")
    # Several digests of each text, so that a small corpus shows most pairs of characters too.
    seeds = sample.select(F.sha2("text", 256).alias("seed"), F.explode(F.sequence(F.lit(1), F.lit(16))).alias("turn"))
    digest = seeds.select(F.sha2(F.concat("seed", "turn"), 256).alias("digest"))
    random = digest.select(F.explode(F.array("digest", F.base64(F.unhex("digest")))).alias("string"), F.lit(True).alias("random"))
    words = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_]+"), F.lit(0)), lambda word: F.length(word) < 20)
    # The words are a column of their own, so that they are not found again for every triple.
    found = sample.select(words.alias("words"))
    joined = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)), F.lit(3)),
        lambda k: F.array_join(F.slice("words", k, 3), "_"),
    )
    ordinary = found.select(F.explode(F.concat("words", joined)).alias("string"), F.lit(False).alias("random"))
    return random.unionByName(ordinary)


def train_models(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of random against ordinary for every pair of neighbouring characters.

    ``strings(string, random)`` holds labelled examples. Entry ``128 * a + b`` is for character
    code ``a`` followed by ``b``. Both models are mixed with chance: one character in ``1 / CHANCE`` is any printable one. That share is
    the same for samples of every size, so a token scores alike in small and large corpora.
    """
    ascii_only = strings.where(F.col("string").rlike(r"^[\x20-\x7e]{2,}$"))
    place = F.explode(F.sequence(F.lit(1), F.length("string") - 1))
    pairs = ascii_only.select("random", F.col("string"), place.alias("at")).select("random", F.expr("substring(string, at, 2)").alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary"))
    seen = {row.pair: (row.random, row.ordinary) for row in counts.collect()}  # at most 95 * 95 rows
    totals, followers = ([[0] * _CODES for _ in range(2)] for _ in range(2))
    for pair, both in seen.items():
        for side in range(2):
            totals[side][ord(pair[0])] += both[side]
            followers[side][ord(pair[1])] += both[side]
    everything = [sum(side) for side in totals]

    def share(side: int, a: int, b: int, count: int) -> float:
        if totals[side][a]:
            return count / totals[side][a]
        # A character that this side never shows is followed by what follows any other.
        return followers[side][b] / everything[side] if everything[side] else 1 / _PRINTABLE

    table = [0.0] * (_CODES * _CODES)
    for a in range(_CODES):
        for b in range(_CODES):
            both = seen.get(chr(a) + chr(b), (0, 0))
            likely = [(1 - CHANCE) * share(side, a, b, both[side]) + CHANCE / _PRINTABLE for side in range(2)]
            table[_CODES * a + b] = round(math.log(likely[0] / likely[1]), 4)
    return table


def _score(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a token."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    code = lambda at: F.ascii(F.substring(token, at, 1))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1),
        F.lit(0.0),
        lambda total, at: total + F.element_at(table, code(at) * _CODES + code(at + 1) + 1),
        lambda total: total / (F.length(token) - 1),
    )


def secret_spans(text: Column | str, ratios: list[float] | None = None, least_score: float = 2.4) -> Column:
    """Array of ``(start, kind, stop)`` for all secrets of a text, sorted; ``kind`` is an index into ``KINDS``.

    Matches of one pattern never overlap; those of different patterns may. With ``ratios``
    from :func:`train_models`, long tokens with a mean ratio of ``least_score`` or more are added unless
    a pattern covers them already. Null counts as an empty text.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    spans = F.concat(*[_found(text, kind, *rest) for kind, (_, *rest) in enumerate(PATTERNS)])
    if ratios is not None:
        tokens = _found(text, KINDS.index(RANDOM), TOKEN, 0, 20)
        token = lambda span: F.substring(text, span["start"] + 1, span["stop"] - span["start"])
        uncovered = lambda span: ~F.exists(spans, lambda base: (base["start"] <= span["start"]) & (base["stop"] >= span["stop"]))
        random = F.filter(tokens, lambda span: uncovered(span) & (_score(token(span), ratios) >= least_score))
        spans = F.concat(spans, F.when(text.rlike(TOKEN), random).otherwise(_nothing()))
    return F.array_sort(spans)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``MASK``. Null stays null."""

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["reach"] + 1, span["start"] - state["reach"])
        apart = (span["start"] >= state["reach"]) & (span["stop"] > span["start"])
        return F.struct(
            F.when(apart, F.concat(state["text"], before, F.lit(MASK))).otherwise(state["text"]).alias("text"),
            F.greatest(state["reach"], span["stop"]).alias("reach"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("reach"))
    rest = lambda state: F.concat(state["text"], F.substring(text, state["reach"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
