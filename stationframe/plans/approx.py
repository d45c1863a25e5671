"""Approximate aggregates: sketches that merge across partitions, so the hot
station's rows are summarised where they lie and only sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.operators.aggregates import usable_readings, with_calendar
from stationframe.operators.filters import sample_readings

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_stations(temp: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    df = with_calendar(usable_readings(temp))
    return df.groupBy("year", "month").agg(F.approx_count_distinct("station", rsd).alias("n_stations_est"))


def approx_daily_precipitation_quantiles(precip: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of the month's station-day totals."""
    days = (usable_readings(precip).groupBy("station", "obs_date")
            .agg(F.round(F.sum("value"), 6).alias("total")))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (with_calendar(days).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_days"), q.alias("q"))
            .select("year", "month", "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_station_median_temperature(temp: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return (usable_readings(temp).groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.percentile_approx("value", 0.5, accuracy).alias("median_est")))


def sample_temperature_readings(temp: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Bernoulli sample without replacement; the same seed and input give the
    same rows, and fraction 1 keeps every row."""
    return sample_readings(temp, fraction, seed)
