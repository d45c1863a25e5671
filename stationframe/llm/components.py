"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.session import run_dir


def kept(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read again.

    It is computed once, survives lost executors, and its size is known to the planner.
    """
    folder = f"{run_dir(df.sparkSession, 'kept')}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _to_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    tied = links.join(least, "u")
    if only_larger:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                         F.struct("u", F.col("m").alias("v")))).alias("x")).select("x.*").where("u != v")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links.

    ``links`` has two long columns of one node each; direction, repeats and links
    of a node with itself do not matter. Only nodes with a link to another node
    are returned. Alternates the large-star and small-star steps of Kiveris et al.
    (Connected Components in MapReduce and Beyond) until no link changes; every
    round is written to the shared checkpoint folder, and no round has more links
    than the input.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = kept(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    state = None
    while True:
        mark = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(cast(v as decimal(38, 0)))")).first()
        if mark == state or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v"), F.col("v")).distinct())
        state = mark
        large = _to_least(now.union(now.select("v", "u")), True).distinct()
        now = kept(_to_least(large.where("u > v"), False).distinct())
