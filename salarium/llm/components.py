"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node`` and ``component``, the
    smallest node that it can reach.

    ``edges`` has two columns of node ids; repeats, loops and either direction
    are fine. Each pass first hangs the larger neighbours of a node on the
    smallest node around it and then the smaller ones, which ends in one star per
    component after a number of passes that grows with the logarithm of the
    graph's size. Passes are written to shared storage.
    """
    a, b = edges.columns
    links = edges.where(f"{a} != {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, before = stored(links, "components"), None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        low = both.groupBy("node").agg(F.min("component").alias("low"))
        up = (both.join(low, "node").where("component > node")
              .select(F.col("component").alias("node"), F.least("low", "node").alias("component")))
        up = up.distinct()
        low = up.groupBy("node").agg(F.min("component").alias("low"))
        down = up.join(low, "node").where("component != low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        links = stored(down.unionByName(low.withColumnRenamed("low", "component")).distinct(), "components")
    return links


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
