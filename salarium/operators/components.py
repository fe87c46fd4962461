"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_workspace
from ..sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node`` and ``component``, the
    smallest node that it can reach.

    ``links`` has two columns of nodes; repeats, loops and either direction are
    fine. Every pass hangs each node on the smallest neighbour it knows, and then
    on that one's own, so paths get shorter by half and the number of passes grows
    with the logarithm of the longest. Passes are written to shared storage.
    """
    spark = links.sparkSession
    a, b = links.columns
    keep = lambda df: write_table(df, fresh_workspace(spark, "components"))
    both = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("next"))
    both = keep(both.unionByName(both.select(F.col("next").alias("node"), F.col("node").alias("next"))).distinct())
    found = keep(both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")))
    while True:
        label = found.select(F.col("node").alias("next"), F.col("component").alias("low"))
        near = both.join(label, "next").groupBy("node").agg(F.min("low").alias("low"))
        # The smallest label around a node also goes to the node that it hung on so far.
        told = found.join(near, "node").select("component", "low")
        offers = near.unionByName(told.select(F.col("component").alias("node"), "low")).groupBy("node").agg(F.min("low").alias("low"))
        hung = keep(found.join(offers, "node", "left").select("node", "component", F.least("component", "low").alias("new")))
        up = hung.select(F.col("node").alias("new"), F.col("new").alias("top"))
        jumped = keep(hung.join(up, "new").select("node", "component", F.least("new", "top").alias("new")))
        if not jumped.where("new != component").limit(1).count():
            return found
        found = jumped.select("node", F.col("new").alias("component"))
