"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.skew import look_up
from topicforge.runtime import store


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of some links reaches.

    ``links`` has a row (a, b) for each link.  Returns node and component, for
    all linked nodes that are not the smallest of their component themselves.
    Alternates two steps until nothing changes: every node passes the smallest
    node next to it on to its larger neighbours, then to its smaller ones.
    The rounds needed grow with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node > component")
    edges, state = store(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")).alias("sum")).first()
        if now == state or not now.n:
            return edges
        state = now
        both = edges.union(edges.select("component", "node"))
        larger = _passed_on(both, 2 * now.n).where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = store(larger.where("node > component").distinct(), "links")
        smaller = _passed_on(edges, now.n)
        edges = smaller.select(F.col("component").alias("node"), F.col("least").alias("component")).union(smaller.select("node", "least"))
        edges = store(edges.where("node > component").distinct(), "links")


def _passed_on(edges: DataFrame, total: int) -> DataFrame:
    """The edges with the smallest of their node and all its neighbours, as column least."""
    least = edges.groupBy("node").agg(F.count("*").alias("n"), F.min("component").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return look_up(edges, least, "node", "n", total)
