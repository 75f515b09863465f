"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tables import stored


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them (Kiveris et al., 2014).

    Large stars re-link the larger neighbours of a node, small stars the
    smaller ones and the node itself; both keep the components.
    """
    both = edges if smaller_only else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.join(least, "u")
    if smaller_only:
        linked = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    else:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that is not its component's smallest.

    Alternates large and small stars until nothing changes, which takes a
    number of rounds logarithmic in the size of a component. Each round is a
    written table; the driver sees only its row count and checksum.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
                 "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        now = stored(_stars(_stars(now, smaller_only=False), smaller_only=True), "links")
