"""The station registry: repeats, conflicting versions and position lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.sources.tables import STATIONS_SCHEMA

REGISTRY_COLUMNS = [f.name for f in STATIONS_SCHEMA.fields]


def registry_versions(stations: DataFrame) -> DataFrame:
    """Distinct registry rows with their multiplicity; grouping treats NULL as
    equal to NULL, so identical rows collapse whatever they hold."""
    return stations.groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def validate_registry(stations: DataFrame) -> DataFrame:
    """Ids on more than one row: their rows, distinct versions and whether
    positions conflict."""
    versions = registry_versions(stations)
    return (versions.groupBy("station")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 (F.count_distinct("lat", "lon") > 1).alias("positions_conflict"))
            .where(F.col("n_rows") > 1))


def clean_registry(stations: DataFrame) -> DataFrame:
    """One row per id whose rows all agree; ids with differing rows are left out."""
    versions = registry_versions(stations)
    agreed = (versions.groupBy("station")
              .agg(F.count(F.lit(1)).alias("n_versions"),
                   F.any_value(F.struct(*[c for c in REGISTRY_COLUMNS if c != "station"])).alias("row"))
              .where(F.col("n_versions") == 1))
    return agreed.select("station", "row.*")


def station_positions(stations: DataFrame) -> DataFrame:
    """(station, lat, lon, n_positions): one row per id with its position count.

    Identical repeats collapse; an id with two positions keeps ``n_positions``
    of 2 so that a caller can refuse it.
    """
    return (stations.select("station", "lat", "lon").distinct()
            .groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_positions"),
                 F.min("lat").alias("lat"), F.min("lon").alias("lon")))


def agreed_positions(stations: DataFrame) -> DataFrame:
    """(station, lat, lon) for ids with exactly one position."""
    return (station_positions(stations).where(F.col("n_positions") == 1)
            .select("station", "lat", "lon"))


def require_positions(df: DataFrame, positions: DataFrame, what: str = "reading",
                      on_missing: str = "error") -> DataFrame:
    """Attach lat/lon to each row of ``df`` by station and fail the job on an
    unregistered station or one with two positions; with ``on_missing="drop"``
    rows of unregistered stations are dropped instead (conflicts still fail).

    ``positions`` comes from :func:`station_positions`. The failure is a
    ``raise_error`` inside the coordinate columns, so it fires for exactly the
    rows that use a bad station, on the executors.
    """

    if on_missing not in ("error", "drop"):
        raise ValueError("on_missing must be 'error' or 'drop'")
    joined = df.join(positions.withColumnRenamed("lat", "_lat")
                     .withColumnRenamed("lon", "_lon"), "station", "left" if on_missing == "error" else "inner")

    def checked(c: str):
        return (F.when(F.col("n_positions").isNull(),
                       F.raise_error(F.concat(F.lit(f"{what} names unregistered station "), F.col("station"))))
                .when(F.col("n_positions") > 1,
                      F.raise_error(F.concat(F.lit("station has conflicting positions: "), F.col("station"))))
                .otherwise(F.col(c)))

    return (joined.withColumn("lat", checked("_lat").cast("double"))
            .withColumn("lon", checked("_lon").cast("double"))
            .drop("_lat", "_lon", "n_positions"))
