"""Runs of consecutive calendar days and breaks between observed days.

Runs are found per station over daily rows (gaps and islands): within a run,
day number minus row number is constant. The window is partitioned by
station over at most one row per day, so its size is bounded by the calendar,
not by how often a station reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, flag: str, extra_aggs: list | None = None) -> DataFrame:
    """Maximal runs of consecutive calendar days whose ``flag`` is true.

    ``days`` holds one row per (station, obs_date); a day that is missing or
    whose flag is false ends a run. Returns station, start_date, end_date,
    n_days and any ``extra_aggs`` computed over the run's days.
    """
    flagged = days.where(F.col(flag))
    w = Window.partitionBy("station").orderBy("obs_date")
    islands = flagged.withColumn(
        "_island", F.unix_date("obs_date") - F.row_number().over(w))
    aggs = [F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_days")]
    return islands.groupBy("station", "_island").agg(*(aggs + (extra_aggs or []))).drop("_island")


def longest_run(runs: DataFrame) -> DataFrame:
    """Each station's longest run; ties go to the earliest."""
    best = runs.groupBy("station").agg(
        F.max_by(F.struct("start_date", "end_date", "n_days"),
                 F.struct(F.col("n_days"), -F.unix_date("start_date"))).alias("best"))
    return best.select("station", "best.start_date", "best.end_date", "best.n_days")


def longest_gaps(observed_days: DataFrame) -> DataFrame:
    """Per station with two or more observed days, the longest break between
    consecutive observed days (earliest on ties) as gap_days, gap_start, gap_end."""
    w = Window.partitionBy("station").orderBy("obs_date")
    pairs = (observed_days.select("station", "obs_date")
             .withColumn("_prev", F.lag("obs_date").over(w))
             .where(F.col("_prev").isNotNull())
             .withColumn("gap_days", (F.datediff("obs_date", "_prev") - 1).cast("int")))
    best = pairs.groupBy("station").agg(
        F.max_by(F.struct("gap_days", "_prev", "obs_date"),
                 F.struct(F.col("gap_days"), -F.unix_date("_prev"))).alias("best"))
    return best.select(
        "station", F.col("best.gap_days").alias("gap_days"),
        F.when(F.col("best.gap_days") > 0, F.date_add("best._prev", 1)).alias("gap_start"),
        F.when(F.col("best.gap_days") > 0, F.date_sub("best.obs_date", 1)).alias("gap_end"))
