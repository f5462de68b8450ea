"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import saved


def _stars(edges: DataFrame, folder: str, name: str, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around: those above a node (large star), or the rest and the node itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    least = saved(around.groupBy("a").agg(F.min("b").alias("least")), f"{folder}/{name}-least")
    least = least.withColumn("least", F.least("a", "least"))
    linked = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("node"))
    if large:
        linked = linked.where("a > node").select("a", "b")
    else:
        linked = linked.select("a", "b").unionByName(least.select("a", F.col("least").alias("b")))
    return saved(linked.where("a <> b").distinct(), f"{folder}/{name}")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (two columns of one integer type).

    Returns ``node`` and ``root``, one row per node that has an edge to another node. Large and
    small stars alternate until nothing changes, which takes a number of rounds that grows with
    the logarithm of the longest chain. Each round works on the edges with joins and aggregations
    alone and is written below ``folder``.
    """
    a, b = edges.columns
    current = saved(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), f"{folder}/edges")
    state = None
    step = 0
    while True:
        current = _stars(_stars(current, folder, f"large-{step}", True), folder, f"small-{step}", False)
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state, step = mark, step + 1
