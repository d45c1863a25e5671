"""Groups of things that are linked, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``first``, the smallest member of its group, for everything named in the two columns of ``links``.

    Links have no direction; their ends are of one type that has an order. Every step ties all neighbours of a
    member to the smallest of them, in turn the greater and the smaller ones, until nothing changes. That takes about as many steps as
    a chain's length has binary digits, and no step adds links, so a group of any size is never held in one place.
    """
    x, y = (F.col(c) for c in links.columns)
    known = stored(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a is not null and b is not null").distinct())
    proper, before = known.where("a != b"), None
    while True:
        state = proper.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = proper.unionByName(proper.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = greater.groupBy("a").agg(F.min("b").alias("m"))
        smaller = greater.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        proper = stored(smaller.unionByName(lowest.withColumnRenamed("m", "b")).distinct())
    members = known.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    return members.join(proper.select(F.col("a").alias("member"), F.col("b").alias("first")), "member", "left").select(
        "member", F.coalesce("first", "member").alias("first"))
