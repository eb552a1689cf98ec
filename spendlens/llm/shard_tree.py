"""Shards chosen by descending a weighted tree of regions, racks and shards.

At every level a row draws a number for each child from a hash of its key and the child's
name, scaled by the child's weight, and follows the smallest. A child's share of the rows is
its share of the weight. A draw depends on nothing but the key, the child and its weight, so a change of weight
moves rows only into or out of the subtree that changed. A shard added in a region of its own therefore
takes rows from all others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def balanced_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards, dealt to regions of ``racks`` racks each."""
    per_region = racks * shards_per_rack
    return [Shard(f"region{i // per_region}", f"rack{i // shards_per_rack % racks}", i) for i in range(shards)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own so that rows move only into it."""
    number = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(f"added{number}", "rack0", number, weight)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponential draw with rate ``weight``; the smallest of several wins in proportion to weight."""
    share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(share) / F.lit(weight)


def _descend(key: Column, shards: Sequence[Shard], level: int, path: str) -> Column:
    """Shard number below one node; ``level`` is the field of :class:`Shard` that names its children."""
    children: dict = {}
    for shard in shards:
        if shard.weight > 0:
            children.setdefault(shard[level], []).append(shard)
    if not children:
        raise ValueError("the tree has no shard with a weight above 0")
    below = [
        F.lit(group[0].shard) if level == 2 else _descend(key, group, level + 1, f"{path}/{name}")
        for name, group in children.items()
    ]
    if len(below) == 1:
        return below[0]
    draws = [
        F.struct(_draw(key, f"{path}/{name}", sum(s.weight for s in group)).alias("draw"), F.lit(i).alias("child"))
        for i, (name, group) in enumerate(children.items())
    ]
    winner = F.least(*draws)["child"]
    return F.element_at(F.array(*below), winner + 1) if level == 2 else _choose(winner, below)


def _choose(winner: Column, below: list[Column]) -> Column:
    chosen = F.when(winner == 0, below[0])
    for i, column in enumerate(below[1:], 1):
        chosen = chosen.when(winner == i, column)
    return chosen


def shard_of(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Number of the shard that ``key`` belongs to. Equal keys share a shard, null keys among them."""
    return _descend(F.col(key) if isinstance(key, str) else key, tree, 0, "").cast("int")
