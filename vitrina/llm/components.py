"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import saved


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")
    ).first()
    return row["n"], row["s"]


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, root) for every node of `edges(a, b)` that has a neighbour.

    `root` is the smallest node of the component.  Two alternating steps
    shrink every component to a star around it: first each node links its
    larger neighbours to the smallest node in sight, then each node links
    itself and its smaller neighbours to the smallest of them.  Rounds grow
    with the logarithm of the longest path.  Edges with a null end and loops
    are ignored.  Minima are written out before they are joined, so that a
    node with very many neighbours can be split over tasks.
    """
    current = saved(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct(),
        "components",
    )
    before = _signature(current)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        both = current.select("u", "v").union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = saved(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "components")
        large = saved(
            both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "components",
        )
        lowest = saved(large.groupBy("u").agg(F.min("v").alias("m")), "components")
        small = (
            large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", F.col("m").alias("v"))).distinct()
        )
        current = saved(small, "components")
        after = _signature(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
