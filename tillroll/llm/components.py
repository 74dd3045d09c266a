"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def _to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all, or the larger ones) to the least among them and itself."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = pairs.join(least, "a")
    moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved if larger_only else joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.selectExpr("a", "least as b"))


def connected_components(links: DataFrame) -> DataFrame:
    """From links of a and b to rows of node and component, the least node that links reach.

    Every round first links larger neighbours, then smaller ones, to the least node
    around, which at least halves long chains; a node with very many neighbours is
    aggregated before it is shuffled. Nodes without a link don't appear.
    """
    state = materialize(links.selectExpr("greatest(a, b) as a", "least(a, b) as b").filter("a > b").distinct(), "links")
    summary = None
    while True:
        both = state.union(state.selectExpr("b as a", "a as b"))
        outer = _to_least(both, larger_only=True).filter("a > b").distinct()
        state = materialize(_to_least(outer, larger_only=False).filter("a > b").distinct(), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary:
            return state.selectExpr("a as node", "b as component").union(state.select("b", "b").distinct())
        summary = now
