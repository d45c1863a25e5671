"""Regional averages over the station lists of named regions.

Region lists are small; they are broadcast after a size check and joined to
per-station monthly aggregates, never to raw readings, except where a
repeated listing is meant to multiply readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.operators.aggregates import station_monthly_means, station_monthly_totals, usable_readings, with_calendar
from stationframe.operators.joins import in_region, join_region, region_members


def regional_monthly_precipitation(precip: DataFrame, region_stations: DataFrame, region: str = "Ostmark",
                                   first_year: int = 1993, last_year: int = 2016) -> DataFrame:
    """Mean monthly total over the region's distinct listed stations that reported."""
    readings = in_region(usable_readings(precip, first_year, last_year), region_stations, region)
    totals = with_calendar(readings).groupBy("station", "year", "month").agg(F.sum("value").alias("total"))
    return (totals.groupBy("year", "month").agg(F.avg("total").alias("mean_total")))


REGIONAL_MONTHLY_PRECIPITATION_SQL = """
WITH s AS (SELECT DISTINCT station FROM region_stations WHERE region = 'Ostmark'),
     t AS (SELECT station, year(obs_date) AS y, month(obs_date) AS m, sum(value) AS total FROM precipitation_readings
           WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
             AND station IN (SELECT station FROM s) GROUP BY 1, 2, 3)
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, avg(total) AS mean_total FROM t GROUP BY 1, 2
ORDER BY year DESC, month DESC
"""


def regional_monthly_precipitation_joined(precip: DataFrame, region_stations: DataFrame, region: str = "Ostmark",
                                          first_year: int = 1993, last_year: int = 2016) -> DataFrame:
    """As :func:`regional_monthly_precipitation`, through an inner join with the
    listing, so a station listed k times adds k times its total."""
    readings = join_region(usable_readings(precip, first_year, last_year), region_stations, region)
    totals = with_calendar(readings).groupBy("station", "year", "month").agg(F.sum("value").alias("total"))
    return (totals.groupBy("year", "month").agg(F.avg("total").alias("mean_total")))


REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL = """
WITH t AS (SELECT p.station, year(obs_date) AS y, month(obs_date) AS m, sum(value) AS total
           FROM precipitation_readings p JOIN region_stations r ON p.station = r.station AND r.region = 'Ostmark'
           WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
           GROUP BY 1, 2, 3)
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, avg(total) AS mean_total FROM t GROUP BY 1, 2
ORDER BY year DESC, month DESC
"""


def all_regions_monthly_precipitation(precip: DataFrame, region_stations: DataFrame,
                                      first_year: int = 1993, last_year: int = 2016) -> DataFrame:
    """The regional monthly average for every region at once.

    Station-month totals are computed once, then joined to the (region,
    station) pairs: the join sees one row per station-month, not per reading.
    """
    totals = station_monthly_totals(precip, first_year, last_year)
    members = region_members(region_stations)
    return (totals.join(members, "station", "inner")
            .groupBy("region", "year", "month")
            .agg(F.avg("total").alias("mean_total"), F.count(F.lit(1)).alias("n_stations")))


ALL_REGIONS_MONTHLY_PRECIPITATION_SQL = """
WITH s AS (SELECT DISTINCT region, station FROM region_stations),
     t AS (SELECT station, year(obs_date) AS y, month(obs_date) AS m, sum(value) AS total FROM precipitation_readings
           WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
           GROUP BY 1, 2, 3)
SELECT region, CAST(y AS INT) AS year, CAST(m AS INT) AS month, avg(total) AS mean_total, count(*) AS n_stations
FROM t JOIN s USING (station) GROUP BY 1, 2, 3
"""


def regional_monthly_temperature(temp: DataFrame, region_stations: DataFrame,
                                 first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Per region and month, the mean of its reporting stations' monthly means."""
    means = station_monthly_means(temp, first_year, last_year)
    members = region_members(region_stations)
    return (means.join(members, "station", "inner")
            .groupBy("region", "year", "month")
            .agg(F.avg("mean_value").alias("mean_value"), F.count(F.lit(1)).alias("n_stations")))


REGIONAL_MONTHLY_TEMPERATURE_SQL = """
WITH s AS (SELECT DISTINCT region, station FROM region_stations),
     t AS (SELECT station, year(obs_date) AS y, month(obs_date) AS m, avg(value) AS mv FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
           GROUP BY 1, 2, 3)
SELECT region, CAST(y AS INT) AS year, CAST(m AS INT) AS month, avg(mv) AS mean_value, count(*) AS n_stations
FROM t JOIN s USING (station) GROUP BY 1, 2, 3
"""


def regional_monthly_anomalies(temp: DataFrame, region_stations: DataFrame,
                               first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Per region and month, the mean over its listed stations of their monthly
    temperature anomaly against each station's own normal for that month."""
    from stationframe.plans.climate import monthly_anomalies
    anomalies = monthly_anomalies(temp, first_year, last_year)
    members = region_members(region_stations)
    return (anomalies.join(members, "station", "inner")
            .groupBy("region", "year", "month")
            .agg(F.avg("anomaly").alias("mean_anomaly"), F.count(F.lit(1)).alias("n_stations")))


REGIONAL_MONTHLY_ANOMALIES_SQL = """
WITH m AS (SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, avg(value) AS mv
           FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3),
     n AS (SELECT station, month, avg(mv) AS nv FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2),
     a AS (SELECT m.station, m.year, m.month, m.mv - n.nv AS anomaly FROM m JOIN n USING (station, month)),
     s AS (SELECT DISTINCT region, station FROM region_stations)
SELECT region, year, month, avg(anomaly) AS mean_anomaly, count(*) AS n_stations FROM a JOIN s USING (station)
GROUP BY 1, 2, 3
"""
