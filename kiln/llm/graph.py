"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for the nodes of ``edges``.

    ``edges`` has two BIGINT columns; loops and edges with a null are left out.
    Every link points from a node to a smaller one. Each turn moves all links of a
    node to its smallest neighbour, then to that neighbour's own smallest neighbour,
    until each node has one link, to the root of its component. The number of turns
    grows with the logarithm of the longest path; nothing is collected.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    signature = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 40))).first()
        if now == signature:
            break
        signature = now
        lowest = links.groupBy("node").agg(F.min("to").alias("low"))
        starred = (
            links.join(lowest, "node")
            .select(F.inline(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))))
            .where("node != to")
            .distinct()
        )
        above = starred.groupBy(F.col("node").alias("to")).agg(F.min("to").alias("low"))
        links = starred.join(above, "to", "left").select("node", F.coalesce("low", "to").alias("to")).distinct().checkpoint()
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))
