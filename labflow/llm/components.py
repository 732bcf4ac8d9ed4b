"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.llm.storage import stored


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """Link the larger (``upward``) or the smaller neighbours of each node to its smallest one."""
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if upward:
        pairs = pairs.union(pairs.select("other", "node"))
    least = stored(pairs.groupBy("node").agg(F.min("other").alias("least"))
                   .withColumn("least", F.least("node", "least")), "least-neighbours")
    near = pairs.join(least, "node")
    if upward:
        found = near.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        found = near.where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    return stored(found.distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` but the smallest ones.

    ``links`` has the long columns ``a`` and ``b``, which differ. The links shrink to stars
    around the smallest nodes in a number of passes that grows with the logarithm of the graph.
    """
    state, last = stored(links.select("a", "b").distinct(), "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == last or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, last = _contract(_contract(state, upward=True), upward=False), now
