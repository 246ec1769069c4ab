"""URL filters with dated lists: every capture is judged by the entries active when it was fetched.

Dated additions and removals become validity intervals. A capture looks up its host, the domains
above it and its full address as of its fetch time. Both sides are cut at month borders, so one
host or one entry with a long history spreads over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-01"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals from dated rows (``list``, ``pattern``, ``verdict``, ``dated``).

    A row holds from its time on, until the next row for the pattern in that list; the verdict is
    block, allow or remove. Of rows with one time the last by verdict holds. Nulls are ignored.
    """
    key = Window.partitionBy("list", "pattern").orderBy("dated")
    rows = entries.dropna(subset=["list", "pattern", "verdict", "dated"]).withColumn("pattern", F.lower("pattern"))
    rows = rows.groupBy("list", "pattern", "dated").agg(F.max("verdict").alias("verdict"))
    rows = rows.withColumn("until", F.coalesce(F.lead("dated").over(key), F.to_timestamp(F.lit(FOREVER))))
    return rows.where("verdict <> 'remove'")


def _months(start: Column, end: Column) -> Column:
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))


def _patterns(url: Column, levels: int) -> Column:
    """What a list can name for ``url``: its address without scheme and fragment, its host, and each domain above
    of up to ``levels`` labels."""
    address = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(address, r"^([^/?:]*)", 1), r"\.$", "")
    above = lambda own: F.transform(F.sequence(F.lit(1), F.least(F.size(own), F.lit(levels))), lambda n: F.array_join(F.slice(own, -n, n), "."))
    domains = F.flatten(F.transform(F.array(F.split(host, r"\.")), above))
    return F.filter(F.array_distinct(F.concat(F.array(address, host), domains)), lambda x: x != "")


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``id_col``, url, fetch time, ``blocked``, and the deciding list and pattern, for each capture.

    The longest pattern decides, and allow beats block at equal length. Captures that no entry
    matches, or without a url or a time, aren't blocked. Captures with equal id, url and time
    make one row.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(time_col).cast("timestamp").alias("at"))
    levels = entries.agg(F.max(F.size(F.split("pattern", r"\.")))).first()[0] or 1
    span = rows.agg(F.min("at").alias("first"), F.max("at").alias("last"))  # one row
    active = validity_intervals(entries).join(F.broadcast(span), (F.col("dated") <= F.col("last")) & (F.col("until") > F.col("first")))
    active = active.withColumn("month", F.explode(_months(F.greatest("dated", "first"), F.least("until", "last")))).drop("first", "last")
    asked = rows.withColumn("month", F.trunc("at", "month")).withColumn("pattern", F.explode_outer(_patterns(F.col("url"), max(1, levels))))
    as_of = (asked["pattern"] == active["pattern"]) & (asked["month"] == active["month"]) & (asked["at"] >= active["dated"]) & (asked["at"] < active["until"])
    found = asked.join(active, as_of, "left").select(
        "id", "url", "at", F.when(active["pattern"].isNotNull(), F.struct(F.length(active["pattern"]).alias("size"), (F.col("verdict") == "allow").alias("allow"), "list", active["pattern"].alias("pattern"))).alias("entry")
    )
    best = found.groupBy("id", "url", "at").agg(F.max("entry").alias("entry"))
    return best.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), F.coalesce(~F.col("entry.allow"), F.lit(False)).alias("blocked"), F.col("entry.list").alias("list"), F.col("entry.pattern").alias("pattern")
    )
