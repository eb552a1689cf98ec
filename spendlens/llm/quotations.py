"""Conversations rebuilt from messages that quote each other.

Replies carry the text they answer behind ``>`` marks, one more for every step back. Each message is
split into passages of one quote level, compared by their lower-cased words, so that rewrapped lines and changed
spacing still match. What a reply quotes is, with one mark removed, the message it answers together with the
quotes below it; that context tells apart messages with the same words, such as "Thanks". Single passages find
the message where only part of it is quoted. Where the answered message is missing, the reply is linked to the
nearest older one that it quotes. Following these links to the first message gives the conversation and the number of
steps into it.
"""

from __future__ import annotations

from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.texts import text_function
from spendlens.plans.workspace import new_workspace

#: What a quoted key stands for: one passage, all words of a message, or these with the quotes below them.
_PASSAGE, _WORDS, _CONTEXT = range(3)
_QUOTED = pa.struct([("level", pa.int32()), ("kind", pa.int32()), ("key", pa.binary())])
_PARTS = pa.struct([("text", pa.string()), ("wrote", pa.list_(pa.binary())), ("quoted", pa.list_(_QUOTED))])
_PRIME, _BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def _split(text: str) -> list[dict]:
    """Passages of a message: neighbouring lines of one level, cut at blank lines."""
    result: list[dict] = []
    ended = True
    for line in text.split("\n"):
        level, rest = 0, line
        while rest.startswith((">", " >")):
            level, rest = level + 1, rest.lstrip(" ")[1:]
        rest = rest.removeprefix(" ") if level else rest
        if not rest.strip():
            ended = True
        elif ended or result[-1]["level"] != level:
            result.append({"level": level, "text": rest})
            ended = False
        else:
            result[-1]["text"] += "\n" + rest
    return result


def _number(words: list[str]) -> int:
    """A number for a run of words, 0 for none."""
    return int.from_bytes(md5(" ".join(words).encode("utf-8", "replace")).digest()) % _PRIME if words else 0


def _parts(text: str) -> dict:
    """A message's own text, the keys by which replies can quote it, and the keys of what it quotes.

    The key of several levels is a polynomial of their numbers, so the keys of all stretches that start at the first
    level, or end at the last, take one step each.
    """
    passages = _split(text)
    levels: list[list[list[str]]] = [[] for _ in range(max((p["level"] for p in passages), default=0) + 1)]
    for passage in passages:
        levels[passage["level"]].append(passage["text"].lower().split())
    numbers = [_number([word for words in level for word in words]) for level in levels]
    wrote, total, power = {_number(words) for words in levels[0]}, 0, 1
    for number in numbers:
        total, power = (total + number * power) % _PRIME, power * _BASE % _PRIME
        wrote.add(total)
    quoted, total = [], 0
    for level in range(len(levels) - 1, 0, -1):
        total = (numbers[level] + total * _BASE) % _PRIME
        kinds = {_number(words): _PASSAGE for words in levels[level]}
        kinds[total] = _CONTEXT if level < len(levels) - 1 else _WORDS
        quoted += [{"level": level, "kind": kind, "key": key.to_bytes(16)} for key, kind in kinds.items()]
    own = "\n\n".join(p["text"] for p in passages if p["level"] == 0)
    return {"text": own, "wrote": [key.to_bytes(16) for key in wrote - {0}], "quoted": quoted}


def _message_parts(text: Column | str) -> Column:
    def build():
        return lambda texts: pa.array([_parts(t.decode("utf-8", "replace")) for t in texts], _PARTS)

    return text_function(build, "text string, wrote array<binary>, quoted array<struct<level:int,kind:int,key:binary>>")(text)


def _latest_writers(wrote: DataFrame, quoted: DataFrame, folder: str) -> DataFrame:
    """``quoted(key, sent, message_id, ...)`` with ``origin``, the latest earlier message that wrote the key, and
    ``writers``, the number of earlier ones. Keys that nobody wrote before are left out.

    All rows are sorted by key and time over many tasks, so a very common key is spread too. Each part
    learns from the parts before it which message wrote its first key last.
    """
    spark = wrote.sparkSession
    order = ["key", "sent", "writes", "message_id"]  # at the same time, quotes come before what is written
    rows = wrote.withColumn("writes", F.lit(True)).unionByName(quoted.withColumn("writes", F.lit(False)), allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/keys")
    rows = spark.read.parquet(f"{folder}/keys")

    writer = F.when(F.col("writes"), F.struct("sent", "message_id"))
    last = rows.groupBy("part", "key").agg(F.max(writer).alias("origin"), F.count(writer).alias("writers"))
    last = last.groupBy("part").agg(F.max(F.when(F.col("writers") > 0, F.struct("key", "origin", "writers"))).alias("last"))
    so_far = F.sum("last.writers").over(Window.partitionBy("last.key").orderBy("part"))
    last = last.select("part", F.when(F.col("last").isNotNull(), F.struct("last.key", "last.origin", so_far.alias("writers"))).alias("last"))
    # One row for each part, a fixed number.
    before = last.select("part", F.max("last").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))

    here = Window.partitionBy("part", "key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select("*", F.last(writer, True).over(here).alias("near"), F.count(writer).over(here).alias("n")).where("not writes")
    same = F.col("before.key") == F.col("key")
    return (
        found.join(F.broadcast(before), "part")
        .withColumn("origin", F.coalesce("near", F.when(same, F.col("before.origin"))))
        .withColumn("writers", F.col("n") + F.when(same, F.col("before.writers")).otherwise(0))
        .where("origin is not null")
        .select(*quoted.columns, "origin", "writers")
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages(message_id, sent, text, ...)``, one row per message.

    Returns ``message_id``, ``sent``, ``parent_id`` (null for a first message), ``conversation_id`` (id of its first
    message), ``depth`` (replies before it) and ``text`` without quotes; ``(depth, sent,
    message_id)`` puts every reply after what it answers. Other columns are ignored.

    ``sent`` orders the messages; only an earlier one can be answered. A message is recognised by its words with the
    quotes below them, or by words that no other message wrote before; failing that, the latest message with the
    quoted words is taken. Quotes with fewer marks go first, deeper ones count where these find no message. Rows without ``message_id`` or ``sent`` stay as conversations of their
    own; of rows that repeat a ``message_id`` the earliest is linked, and all get its result.
    """
    spark = messages.sparkSession
    folder = new_workspace(spark, "replies")
    messages.select("message_id", "sent", _message_parts("text").alias("parts")).select("message_id", "sent", "parts.*").write.parquet(
        f"{folder}/messages"
    )
    parts = spark.read.parquet(f"{folder}/messages")

    known = parts.where("message_id is not null and sent is not null")
    wrote = known.select("message_id", "sent", F.explode("wrote").alias("key")).groupBy("key", "message_id").agg(F.min("sent").alias("sent"))
    first = known.groupBy("message_id").agg(F.min(F.struct("sent", (-F.size("quoted")).alias("fewer"), "quoted")).alias("m"))
    quoted = first.select("message_id", "m.sent", F.inline("m.quoted"))
    sure = (F.col("kind") == _CONTEXT) | (F.col("writers") == 1)
    parent = (
        _latest_writers(wrote, quoted, folder)
        .groupBy("message_id", "level", "origin")
        .agg(F.max(sure).alias("sure"), F.max("kind").alias("kind"), F.count("*").alias("matched"))
        .groupBy("message_id")
        .agg(F.max_by("origin.message_id", F.struct("sure", -F.col("level"), "kind", "matched", "origin")).alias("parent_id"))
    )
    parent.write.parquet(f"{folder}/parents")
    parent = spark.read.parquet(f"{folder}/parents")
    found = parts.join(parent, "message_id", "left").join(_roots(parent, folder), "message_id", "left")
    return found.select(
        "message_id",
        "sent",
        "parent_id",
        F.coalesce("root", F.when(F.col("sent").isNotNull(), F.col("message_id"))).alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "text",
    )


def _roots(parent: DataFrame, folder: str) -> DataFrame:
    """First message above every reply and the number of steps to it.

    Each round doubles the steps that a message has looked back, so a conversation of ``n``
    replies in a row takes about ``log2(n)`` rounds. Rounds are written to shared storage.
    """
    spark, turn = parent.sparkSession, 0
    current = parent.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"))
    while True:
        current.write.parquet(f"{folder}/roots{turn}")
        current, turn = spark.read.parquet(f"{folder}/roots{turn}"), turn + 1
        above = current.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        if current.join(above, "root", "leftsemi").isEmpty():
            return current
        current = current.join(above, "root", "left").select(
            "message_id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
