"""URL filters whose lists change over time.

Dated list entries become validity intervals. An as-of join then judges every capture
by the entries that were active when it was fetched, so a page isn't dropped for a
listing that came later or had been lifted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, else null."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every parent domain of at least two labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """From entries of list_name, domain, listed and at to intervals of list_name, domain, since and until.

    An entry holds until the next one of the same list and domain; the last one has no
    end. Of entries at the same moment the one that lists the domain counts. Entries
    with a null in any of these columns say nothing and are left out.
    """
    moments = (
        entries.select("list_name", F.lower("domain").alias("domain"), "listed", F.col("at").cast("timestamp").alias("since"))
        .dropna()
        .groupBy("list_name", "domain", "since")
        .agg(F.max("listed").alias("listed"))
    )
    following = Window.partitionBy("list_name", "domain").orderBy("since")
    return moments.withColumn("until", F.lead("since").over(following)).filter("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: page_id, host, fetched_at, lists (names of those that covered it then) and blocked.

    An entry for a domain covers all hosts below it. A capture without a host or a time
    is on no list. Repeated captures are judged alike; further columns are ignored.
    """
    seen = captures.select("page_id", host_of(F.col("url")).alias("host"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    # A verdict depends on host and time only, so captures of a busy host meet the lists once a moment.
    moments = seen.dropna(subset=["host", "fetched_at"]).select("host", "fetched_at").distinct()
    active = (
        moments.withColumn("domain", F.explode(domains_of(F.col("host"))))
        .join(validity_intervals(entries), "domain")
        .filter("since <= fetched_at and (until is null or fetched_at < until)")
        .groupBy("host", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    )
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return seen.join(active, ["host", "fetched_at"], "left").select("page_id", "host", "fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
