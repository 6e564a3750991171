"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lensfold.session import stable


def _state(links: DataFrame) -> Row:
    """A digest of all links, which tells whether a round changed any."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has two columns of comparable node values.  Alternating star
    operations hang every node under a smaller one until each component is a
    star around its smallest node, in about log(n) rounds.  Each round joins and
    aggregates on the cluster and is checkpointed.  Links of a node to itself
    and repeated links do no harm.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stable(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("node != parent").distinct())
    before = _state(links)
    while True:
        # Every node's larger neighbours move under its smallest neighbour.
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("parent > node").join(smallest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        large = larger.distinct()
        # Every node and its smaller neighbours move under the smallest of them.
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        moved = large.join(lowest, "node").where("parent != low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        links = stable(moved.unionByName(lowest.select("node", F.col("low").alias("parent"))).distinct())
        now = _state(links)
        if now == before:
            return links.select("node", F.col("parent").alias("component"))
        before = now
