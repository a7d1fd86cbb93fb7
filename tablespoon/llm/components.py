"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hang every node's neighbours on the smallest node of its neighbourhood.

    With ``both_ways`` a node hangs its larger neighbours there; without, its smaller
    ones and itself. Alternating the two flattens every component to a star without
    any node's edges growing.
    """
    if both_ways:
        around = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        around = edges
    least = around.groupBy("high").agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("least", "high"))
    hung = around.join(least, "high")
    if both_ways:
        hung = hung.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        hung = hung.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        hung = hung.unionAll(least.select("high", F.col("least").alias("low")))
    return hung.where("high <> low").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each node that has an edge, with the smallest node reachable from it.

    Returns ``node`` and ``component``. Edges with a null end and loops are ignored.
    Each round stores its edges, so a lost executor costs one round at most; the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "edges",
    )
    state = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = edges.select(state).first()
    while True:
        edges = stored(_star(_star(edges, True), False), "edges")
        after = edges.select(state).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
