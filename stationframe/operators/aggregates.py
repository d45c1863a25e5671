"""Aggregations over readings: daily, monthly and yearly summaries.

Every summary first reduces readings to one row per station-day or
station-month with Spark's partial (map-side) aggregation, so a station that
reports every second costs no more shuffle than one that reports once a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.functions.columns import round6, usable
from stationframe.operators.filters import filter_years


def usable_readings(readings: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Readings whose value is neither NULL nor NaN, optionally within a year range."""
    df = readings.where(usable("value"))
    if first_year is not None:
        df = filter_years(df, first_year, last_year)
    return df


def with_calendar(df: DataFrame, column: str = "obs_date") -> DataFrame:
    return df.withColumn("year", F.year(column)).withColumn("month", F.month(column))


def daily_extremes(readings: DataFrame) -> DataFrame:
    """(station, obs_date, min_value, max_value, midrange, n_readings) over usable rows."""
    return (usable_readings(readings).groupBy("station", "obs_date")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("n_readings"))
            .withColumn("midrange", (F.col("max_value") + F.col("min_value")) / 2)
            .select("station", "obs_date", "min_value", "max_value", "midrange", "n_readings"))


def daily_totals(readings: DataFrame) -> DataFrame:
    """(station, obs_date, total, n_readings): sum of usable values, rounded to 6
    decimals so that summation order never changes a comparison."""
    return (usable_readings(readings).groupBy("station", "obs_date")
            .agg(round6(F.sum("value")).alias("total"), F.count(F.lit(1)).alias("n_readings")))


def station_monthly_means(readings: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """(station, year, month, mean_value, n_readings): plain mean of usable readings."""
    df = with_calendar(usable_readings(readings, first_year, last_year))
    return (df.groupBy("station", "year", "month")
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_readings")))


def station_monthly_totals(readings: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """(station, year, month, total): sum of usable values, every row adding."""
    df = with_calendar(usable_readings(readings, first_year, last_year))
    return df.groupBy("station", "year", "month").agg(F.sum("value").alias("total"))


def station_yearly_means(readings: DataFrame) -> DataFrame:
    """(station, year, mean_value): plain mean of a station's usable readings in a year."""
    df = usable_readings(readings).withColumn("year", F.year("obs_date"))
    return df.groupBy("station", "year").agg(F.avg("value").alias("mean_value"))


def weighted_means(df: DataFrame, keys: list[str], value: str, weights: list[str]) -> DataFrame:
    """sum(w * value) / sum(w) per key for several weight columns in one pass;
    NULL where a weight sums to zero."""
    aggs = []
    for w in weights:
        aggs.append(F.try_divide(F.sum(F.col(w) * F.col(value)), F.sum(w)).alias(f"mean_{w}"))
    return df.groupBy(*keys).agg(*aggs)
