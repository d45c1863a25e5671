"""Join helpers: bounded broadcast and region membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is fixed by parameters, not by data
    (one row per year of a year range, per grid point, per target hour)."""
    return F.broadcast(df)


def region_members(region_stations: DataFrame, region: str | None = None) -> DataFrame:
    """Distinct (region, station) pairs, optionally of one region (exact text)."""
    df = region_stations
    if region is not None:
        df = df.where(F.col("region") == F.lit(region))
    return df.select("region", "station").distinct()


def in_region(readings: DataFrame, region_stations: DataFrame, region: str) -> DataFrame:
    """Readings of stations listed for a region; a repeated listing has no effect."""
    members = region_members(region_stations, region).select("station")
    return readings.join(members, "station", "left_semi")


def join_region(readings: DataFrame, region_stations: DataFrame, region: str) -> DataFrame:
    """Readings joined to every listing of their station, so a station listed k
    times yields each reading k times."""
    listed = region_stations.where(F.col("region") == F.lit(region)).select("station")
    return readings.join(listed, "station", "inner")
