"""Joins of large tables to dimensions.

A customer lookup needs two numbers a member, so even millions of members are sent to
the log's tasks: the log itself would be far more to shuffle. For other dimensions the
choice is left to Spark, which knows their size in bytes. Where the log is shuffled, rows
that can never match (guests without a customer number) are spread over all partitions
instead of piling up on the one of the null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members of a numbered dimension that a task can hold: some 50 bytes each.
BROADCAST_MEMBERS = 5_000_000


def lookup_key(facts: DataFrame, dim: DataFrame, natural_key: str, surrogate_key: str,
               spread_col: Column | None = None, null_matches: bool = False,
               broadcast_members: int = BROADCAST_MEMBERS) -> DataFrame:
    """Left-join ``dim``'s ``surrogate_key`` onto ``facts`` by ``natural_key``.

    Every fact row is kept exactly once (``dim`` has one row per natural key).
    With ``null_matches`` a null natural key matches the dimension's null row;
    otherwise null keys get a null surrogate key. ``spread_col`` (any
    well-distributed column) then gives each of those rows a join key of its own, unless
    ``dim``, which is counted for this, has few enough members to be broadcast.
    """
    dim = dim.select(F.col(natural_key).alias("_dim_nk"), F.col(surrogate_key))
    if null_matches:
        return facts.join(dim, facts[natural_key].eqNullSafe(dim["_dim_nk"]), "left").drop("_dim_nk")
    if spread_col is None:
        return facts.join(dim, facts[natural_key] == dim["_dim_nk"], "left").drop("_dim_nk")
    if dim.count() <= broadcast_members:
        return facts.join(F.broadcast(dim), facts[natural_key] == dim["_dim_nk"], "left").drop("_dim_nk")
    # The second column keeps these made keys from matching a member by chance.
    is_null = F.col(natural_key).isNull()
    fact_side = facts.withColumns({
        "_jk_null": is_null,
        "_jk": F.when(is_null, F.xxhash64(spread_col).cast(facts.schema[natural_key].dataType))
                .otherwise(F.col(natural_key)),
    })
    dim_side = dim.withColumn("_dim_null", F.lit(False))
    cond = (fact_side["_jk"] == dim_side["_dim_nk"]) & (fact_side["_jk_null"] == dim_side["_dim_null"])
    return (fact_side.join(dim_side, cond, "left")
            .drop("_jk", "_jk_null", "_dim_nk", "_dim_null"))
