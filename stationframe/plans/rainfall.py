"""Precipitation analyses for design and monitoring: return levels, drought index, and snow or rain."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.functions.columns import observation_time, round6
from stationframe.functions.normal import normal_quantile
from stationframe.operators.asof import latest_before
from stationframe.operators.dedupe import latest_deliveries
from stationframe.operators.sizing import dealt
from stationframe.plans.quality import _sources, plausible_readings
from stationframe.plans.regional import all_regions_monthly_precipitation

EULER_GAMMA = 0.5772156649
ALL_MONTHS = 2**13 - 2  # bits 1 to 12


def rainfall_return_levels(precip: DataFrame, periods: tuple[int, ...] = (2, 10, 50, 100), min_years: int = 10) -> DataFrame:
    """The daily total that a station exceeds on average once in each return period.

    A Gumbel distribution is fitted by moments to each station's annual maxima of daily totals. Only years with a reading
    in every month count, so that stray days do not pass for years; stations with fewer than ``min_years`` of them have no row.
    """
    readings = plausible_readings(latest_deliveries(precip), "precipitation")
    days = readings.groupBy("station", "obs_date").agg(F.sum("value").alias("total"))
    years = (days.groupBy("station", F.year("obs_date").alias("year"))
             .agg(F.max("total").alias("top"), F.expr("bit_or(shiftleft(1, month(obs_date)))").alias("months"))
             .where(F.col("months") == ALL_MONTHS))
    fitted = (years.groupBy("station").agg(F.count("*").alias("n_years"), F.avg("top").alias("mean"), F.stddev_samp("top").alias("spread"))
              .where(F.col("n_years") >= min_years))
    scale = F.col("spread") * (math.sqrt(6) / math.pi)
    yearly_odds = F.array(*[F.struct(F.lit(t).alias("return_period"), F.lit(-math.log(-math.log(1 - 1 / t))).alias("reduced")) for t in periods])
    return (fitted.select("*", F.inline(yearly_odds))
            .select("station", "return_period", "n_years", (F.col("mean") + scale * (F.col("reduced") - EULER_GAMMA)).alias("level_mm")))


RAINFALL_RETURN_LEVELS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time ORDER BY loaded_at DESC,
                  CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 2 ELSE 1 END DESC, value DESC) AS rn FROM precipitation_readings),
     d AS (SELECT station, obs_date, sum(value) AS total FROM c WHERE rn = 1 AND value BETWEEN 0 AND 500 AND NOT isnan(value) GROUP BY 1, 2),
     y AS (SELECT station, year(obs_date) AS y, max(total) AS top FROM d GROUP BY 1, 2 HAVING count(DISTINCT month(obs_date)) = 12),
     f AS (SELECT station, count(*) AS n_years, avg(top) AS m, stddev_samp(top) * sqrt(6) / pi() AS b FROM y GROUP BY 1 HAVING count(*) >= 10)
SELECT station, CAST(t AS INT) AS return_period, n_years, m - 0.5772156649 * b - b * ln(-ln(1 - 1.0::DOUBLE / t)) AS level_mm
FROM f, (VALUES (2), (10), (50), (100)) p(t)
"""


def regional_drought_index(precip: DataFrame, region_stations: DataFrame, first_year: int = 1993, last_year: int = 2016) -> DataFrame:
    """How unusual each region's precipitation of three months was for the time of year, in standard deviations; negative is dry.

    A month counts with the two calendar months before it, if all three have an amount. Among the same month of all years its
    mid-rank gives a probability, by Gringorten's plotting position, and that the standard normal quantile.
    """
    amounts = all_regions_monthly_precipitation(precip, region_stations, first_year, last_year)
    last_three = Window.partitionBy("region").orderBy("month_no").rangeBetween(-2, 0)
    sums = (amounts.withColumn("month_no", F.col("year") * 12 + F.col("month"))
            .select("region", "year", "month", round6(F.sum("mean_total").over(last_three)).alias("total_3m"), F.count("*").over(last_three).alias("n"))
            .where("n = 3"))
    season = Window.partitionBy("region", "month")
    equal = Window.partitionBy("region", "month", "total_3m")
    n_years = F.count("*").over(season)
    place = F.rank().over(season.orderBy("total_3m")) + (F.count("*").over(equal) - 1) / 2
    return (sums.select("region", "year", "month", "total_3m", n_years.alias("n_years"), place.alias("place"))
            .select("region", "year", "month", "total_3m", "n_years",
                    round6(normal_quantile((F.col("place") - 0.44) / (F.col("n_years") + 0.12))).alias("drought_index")))


def rain_or_snow(precip: DataFrame, temp: DataFrame, snow_below: float = 1.0, max_age_hours: int = 24) -> DataFrame:
    """Every current precipitation reading with its station's latest temperature by then, and whether it fell as snow.

    ``snow`` is null without precipitation and where the temperature is missing or older than ``max_age_hours``.

    Readings of both kinds are dealt out once, by station and month. Deliveries and then temperatures are compared where they lie.
    """
    month = F.trunc("obs_date", "month")
    readings = dealt(_sources(temp.drop("quality"), precip.drop("quality")), temp.count() + precip.count(), "station", month).withColumn("month", month)
    current = plausible_readings(latest_deliveries(readings, "month", "source")).withColumn("at", observation_time())
    is_rain = F.col("source") == "precipitation"
    seen = latest_before(current.withColumn("temperature", F.when(~is_rain, F.col("value"))), None, "station", "at", "temperature", "month")
    fresh = F.col("at") <= F.col("temperature_at") + F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    return seen.select("station", "obs_date", "obs_time", "value", "temperature", "temperature_at",
                       F.when((F.col("value") != 0) & fresh, F.col("temperature") <= snow_below).alias("snow"))


RAIN_OR_SNOW_SQL = """
WITH p0 AS (SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time ORDER BY loaded_at DESC,
                   CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 2 ELSE 1 END DESC, value DESC) AS rn FROM precipitation_readings),
     t0 AS (SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time ORDER BY loaded_at DESC,
                   CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 2 ELSE 1 END DESC, value DESC) AS rn FROM temperature_readings),
     p AS (SELECT *, obs_date + CAST(obs_time AS TIME) AS at FROM p0 WHERE rn = 1 AND value BETWEEN 0 AND 500 AND NOT isnan(value)),
     t AS (SELECT station, value, obs_date + CAST(obs_time AS TIME) AS at FROM t0 WHERE rn = 1 AND value BETWEEN -60 AND 50 AND NOT isnan(value))
SELECT p.station, p.obs_date, p.obs_time, p.value, t.value AS temperature, t.at AS temperature_at,
       CASE WHEN p.value <> 0 AND p.at <= t.at + INTERVAL 24 HOURS THEN t.value <= 1.0 END AS snow
FROM p ASOF LEFT JOIN t ON p.station = t.station AND p.at >= t.at
"""
