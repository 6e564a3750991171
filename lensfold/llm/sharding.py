"""Shard assignment by a weighted tree of regions, racks and shards.

Each key descends the tree from the root.  At every node each child draws a
hash of the key and its own name, scaled by its weight, and the best draw
wins.  A draw depends on nothing but the key and that child, so when weights
change, a key moves only if it enters or leaves a subtree whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.llm.tables import number_rows

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, filled into racks and regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = f"region{rack // racks_per_region}"
        tree.setdefault(region, {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own.

    No existing subtree changes its weight, so rows move only into the new shard.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _descend(key: Column, node: dict, path: str) -> Column:
    """The shard that ``key`` reaches below ``node``."""
    draws = []
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    for place, (name, child) in enumerate(children):
        hashed = F.xxhash64(key, F.lit(f"{path}/{name}"))
        uniform = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) * F.lit(2.0**-53)
        draws.append(F.struct((-F.log(uniform) / F.lit(_weight(child))).alias("draw"), F.lit(place).alias("place")))
    winner = F.array_min(F.array(*draws))["place"] if len(draws) > 1 else F.lit(0)
    below = [
        _descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))
        for name, child in children
    ]
    chosen = F.when(winner == 0, below[0])
    for place, shard in enumerate(below[1:], start=1):
        chosen = chosen.when(winner == place, shard)
    return chosen


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard of ``key`` in ``tree``.  A null key is hashed like any other value;
    shards, racks and regions of weight 0 get no rows."""
    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard with a positive weight")
    return _descend(key, tree, "")


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has no bytes), and
    ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated rows
    share a shard and get a slot each.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
    )
    return number_rows(rows, "shard", ["doc_id", "size", "text_crc32"], "slot", buckets=1024)
