"""Temperature analyses: yearly extremes, monthly counts and means, screening.

All of them ignore readings whose value is NULL or NaN and count every other
row as delivered (repeats and corrections included), unless stated otherwise.
Year ranges are inclusive and filter on date bounds, which reach the scan.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.functions.columns import round6, validate_years
from stationframe.operators.aggregates import (
    daily_extremes, daily_totals, station_monthly_means, station_yearly_means,
    usable_readings, with_calendar)
from stationframe.operators.filters import filter_above, filter_bands, filter_truncated
from stationframe.operators.joins import bounded_broadcast
from stationframe.operators.runs import day_runs


def yearly_extremes(temp: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Highest and lowest reading of each year, one row per year, in one aggregation."""
    df = with_calendar(usable_readings(temp, first_year, last_year))
    return (df.groupBy("year").agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")))


YEARLY_EXTREMES_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, max(value) AS max_value, min(value) AS min_value
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1 ORDER BY max_value DESC, year DESC
"""


def _rows_at_extreme(temp: DataFrame, first_year: int, last_year: int, which: str) -> DataFrame:
    """Every usable row whose value equals its year's maximum (or minimum).

    The yearly extreme is a partial aggregate with one row per year; it has at
    most one row per year of the range, so it is broadcast back onto the
    readings instead of shuffling them. Ties and repeated rows are all kept.
    """
    first_year, last_year = validate_years(first_year, last_year)
    df = with_calendar(usable_readings(temp, first_year, last_year)).select("year", "value", "station")
    agg = F.max("value") if which == "max" else F.min("value")
    extremes = df.groupBy("year").agg(agg.alias("value"))
    return (df.join(bounded_broadcast(extremes), ["year", "value"], "inner")
            .select("year", "value", "station"))


def yearly_max_stations(temp: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    return _rows_at_extreme(temp, first_year, last_year, "max")


def yearly_min_stations(temp: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    return _rows_at_extreme(temp, first_year, last_year, "min")


_EXTREME_ROWS_SQL = """
WITH u AS (SELECT CAST(year(obs_date) AS INT) AS year, value, station FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'),
     e AS (SELECT year, {agg}(value) AS value FROM u GROUP BY year)
SELECT u.year, u.value, u.station FROM u JOIN e ON u.year = e.year AND u.value = e.value
ORDER BY value DESC, year DESC, station DESC
"""
YEARLY_MAX_STATIONS_SQL = _EXTREME_ROWS_SQL.format(agg="max")
YEARLY_MIN_STATIONS_SQL = _EXTREME_ROWS_SQL.format(agg="min")


def monthly_exceedances(temp: DataFrame, threshold: int = 10, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Readings per month whose value truncated toward zero exceeds the threshold."""
    df = with_calendar(filter_truncated(usable_readings(temp, first_year, last_year), threshold, inclusive=False))
    return (df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_readings")))


MONTHLY_EXCEEDANCES_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(*) AS n_readings
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
  AND trunc(value) > 10
GROUP BY 1, 2 ORDER BY year DESC, month DESC
"""


def monthly_reading_counts(temp: DataFrame, threshold: float = 10, first_year: int | None = 1950,
                           last_year: int | None = 2014) -> DataFrame:
    """Usable readings per month and those strictly above the threshold."""
    df = with_calendar(usable_readings(temp, first_year, last_year))
    return (df.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if(F.col("value") > F.lit(float(threshold))).alias("n_above")))


MONTHLY_READING_COUNTS_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       count(*) AS n_readings, CAST(count_if(value > 10) AS BIGINT) AS n_above
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2 ORDER BY n_readings DESC, year DESC, month DESC
"""


def monthly_stations_at_least(temp: DataFrame, threshold: int = 10, first_year: int = 1950,
                              last_year: int = 2014) -> DataFrame:
    """Distinct stations per month with a truncated reading at or above the threshold."""
    df = with_calendar(filter_truncated(usable_readings(temp, first_year, last_year), threshold, inclusive=True))
    return (df.groupBy("year", "month").agg(F.count_distinct("station").alias("n_stations")))


MONTHLY_STATIONS_AT_LEAST_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
  AND trunc(value) >= 10
GROUP BY 1, 2 ORDER BY year DESC, month DESC
"""


def monthly_stations_above(temp: DataFrame, threshold: float = 10, first_year: int = 1950,
                           last_year: int = 2014) -> DataFrame:
    """Distinct stations per month with a reading strictly above the threshold."""
    df = with_calendar(filter_above(usable_readings(temp, first_year, last_year), threshold))
    return (df.groupBy("year", "month").agg(F.count_distinct("station").alias("n_stations")))


MONTHLY_STATIONS_ABOVE_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
  AND value > 10
GROUP BY 1, 2 ORDER BY n_stations DESC, year DESC, month DESC
"""


def station_monthly_mean(temp: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Mean of every station-month, each reading weighing equally."""
    return (station_monthly_means(temp, first_year, last_year)
            .select("year", "month", "station", "mean_value"))


STATION_MONTHLY_MEAN_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, avg(value) AS mean_value
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3 ORDER BY year DESC, month DESC, station DESC
"""


def station_monthly_midrange(temp: DataFrame, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Monthly mean of daily midranges, each observed day weighing equally."""
    days = daily_extremes(usable_readings(temp, first_year, last_year))
    return (with_calendar(days).groupBy("year", "month", "station")
            .agg(F.avg("midrange").alias("mean_value")))


STATION_MONTHLY_MIDRANGE_SQL = """
WITH d AS (SELECT station, obs_date, (max(value) + min(value)) / 2 AS mid FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
           GROUP BY 1, 2)
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, avg(mid) AS mean_value
FROM d GROUP BY 1, 2, 3 ORDER BY mean_value DESC, year DESC, month DESC, station DESC
"""


def screen_stations_by_reading(temp: DataFrame, precip: DataFrame, temp_band=(25.0, 30.0),
                               precip_band=(100.0, 200.0)) -> DataFrame:
    """Stations whose all-time top temperature and top single precipitation
    reading both lie in closed bands. Each side is reduced per station before
    the join, so the join sees one row per station."""
    t = usable_readings(temp).groupBy("station").agg(F.max("value").alias("max_temp"))
    p = usable_readings(precip).groupBy("station").agg(F.max("value").alias("max_precip"))
    return (filter_bands(t, max_temp=temp_band)
            .join(filter_bands(p, max_precip=precip_band), "station", "inner")
            .select("station", "max_temp", "max_precip"))


SCREEN_STATIONS_BY_READING_SQL = """
WITH t AS (SELECT station, max(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1),
     p AS (SELECT station, max(value) AS max_precip FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1)
SELECT t.station, max_temp, max_precip FROM t JOIN p ON t.station = p.station
WHERE max_temp BETWEEN 25 AND 30 AND max_precip BETWEEN 100 AND 200
"""


def station_daily_weather(temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Daily maximum temperature beside the daily precipitation total, for
    station-days present in both series (both reduced per day before joining)."""
    t = usable_readings(temp).groupBy("station", "obs_date").agg(F.max("value").alias("max_temp"))
    p = daily_totals(precip).select("station", "obs_date", F.col("total").alias("precip_total"))
    return t.join(p, ["station", "obs_date"], "inner").select("station", "obs_date", "max_temp", "precip_total")


STATION_DAILY_WEATHER_SQL = """
WITH t AS (SELECT station, obs_date, max(value) AS max_temp FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
     p AS (SELECT station, obs_date, round(sum(value), 6) AS precip_total FROM precipitation_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT t.station, t.obs_date, max_temp, precip_total FROM t JOIN p USING (station, obs_date)
"""


def screen_stations_by_day(temp: DataFrame, precip: DataFrame, temp_band=(25.0, 30.0),
                           precip_band=(100.0, 200.0)) -> DataFrame:
    """Bands on the top daily maximum and top daily total over shared days."""
    days = station_daily_weather(temp, precip)
    return (days.groupBy("station")
            .agg(F.max("max_temp").alias("max_temp"), F.max("precip_total").alias("max_precip"))
            .transform(lambda d: filter_bands(d, max_temp=temp_band, max_precip=precip_band)))


SCREEN_STATIONS_BY_DAY_SQL = """
WITH d AS (""" + STATION_DAILY_WEATHER_SQL + """)
SELECT station, max(max_temp) AS max_temp, max(precip_total) AS max_precip FROM d GROUP BY station
HAVING max(max_temp) BETWEEN 25 AND 30 AND max(precip_total) BETWEEN 100 AND 200
ORDER BY station DESC
"""


def station_daily_extremes(temp: DataFrame) -> DataFrame:
    return daily_extremes(temp)


STATION_DAILY_EXTREMES_SQL = """
SELECT station, obs_date, min(value) AS min_value, max(value) AS max_value,
       (max(value) + min(value)) / 2 AS midrange, count(*) AS n_readings
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""


def station_daily_precipitation(precip: DataFrame) -> DataFrame:
    return daily_totals(precip)


STATION_DAILY_PRECIPITATION_SQL = """
SELECT station, obs_date, round(sum(value), 6) AS total, count(*) AS n_readings
FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""


def station_monthly_precipitation(precip: DataFrame) -> DataFrame:
    """Monthly total and observed days per station, built from daily totals."""
    days = (usable_readings(precip).groupBy("station", "obs_date").agg(F.sum("value").alias("total")))
    return (with_calendar(days).groupBy("station", "year", "month")
            .agg(round6(F.sum("total")).alias("total"), F.count(F.lit(1)).alias("n_days")))


STATION_MONTHLY_PRECIPITATION_SQL = """
SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       round(sum(value), 6) AS total, count(DISTINCT obs_date) AS n_days
FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
"""


def extreme_precipitation_days(precip: DataFrame, region_stations: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Station-days with a total of at least ``threshold`` mm, with the sorted
    names of the regions listing the station (empty when none)."""
    days = daily_totals(precip).where(F.col("total") >= F.lit(float(threshold)))
    regions = (region_stations.select("region", "station").distinct()
               .groupBy("station").agg(F.array_sort(F.collect_list("region")).alias("regions")))
    return (days.join(regions, "station", "left")
            .select("station", "obs_date", "total",
                    F.coalesce(F.col("regions"), F.array().cast("array<string>")).alias("regions")))


EXTREME_PRECIPITATION_DAYS_SQL = """
WITH d AS (SELECT station, obs_date, round(sum(value), 6) AS total FROM precipitation_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
     r AS (SELECT station, list_sort(list(DISTINCT region)) AS regions FROM region_stations GROUP BY 1)
SELECT d.station, d.obs_date, d.total, coalesce(r.regions, []::VARCHAR[]) AS regions
FROM d LEFT JOIN r ON d.station = r.station WHERE d.total >= 100
"""


def station_yearly_summary(temp: DataFrame) -> DataFrame:
    df = usable_readings(temp).withColumn("year", F.year("obs_date"))
    return df.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


STATION_YEARLY_SUMMARY_SQL = """
SELECT station, CAST(year(obs_date) AS INT) AS year, count(*) AS n_readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""


def monthly_climate_normals(temp: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Per station and calendar month, the mean of its monthly means over the period."""
    means = station_monthly_means(temp, first_year, last_year)
    return means.groupBy("station", "month").agg(
        F.avg("mean_value").alias("normal_value"), F.count(F.lit(1)).alias("n_years"))


MONTHLY_CLIMATE_NORMALS_SQL = """
WITH m AS (SELECT station, year(obs_date) AS y, CAST(month(obs_date) AS INT) AS month, avg(value) AS mv
           FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
             AND obs_date BETWEEN DATE '1961-01-01' AND DATE '1990-12-31' GROUP BY 1, 2, 3)
SELECT station, month, avg(mv) AS normal_value, count(*) AS n_years FROM m GROUP BY 1, 2
"""


def monthly_anomalies(temp: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Each station-month's mean minus that station's normal for the calendar month.

    The normal is taken from the same monthly means, so the history is read once;
    a window holds one row per year of a station's calendar month.
    """
    first_year, last_year = validate_years(first_year, last_year)
    in_period = F.when(F.col("year").between(first_year, last_year), F.col("mean_value"))
    return (station_monthly_means(temp)
            .withColumn("normal_value", F.avg(in_period).over(Window.partitionBy("station", "month")))
            .where(F.col("normal_value").isNotNull())
            .select("station", "year", "month", "mean_value", "normal_value",
                    (F.col("mean_value") - F.col("normal_value")).alias("anomaly")))


MONTHLY_ANOMALIES_SQL = """
WITH m AS (SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, avg(value) AS mean_value
           FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3),
     n AS (SELECT station, month, avg(mean_value) AS normal_value FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.mean_value, n.normal_value, m.mean_value - n.normal_value AS anomaly
FROM m JOIN n USING (station, month)
"""


def hottest_station_days(temp: DataFrame, top: int = 10) -> DataFrame:
    """Per year, station-days whose daily maximum has fewer than ``top``
    strictly greater station-days that year (ties at the cut kept).

    ``rank() <= top`` lets Spark keep only each partition's local leaders
    before the shuffle (a partial window group limit), so a year's shuffle
    carries a handful of rows per task instead of all its station-days.
    """
    days = (usable_readings(temp).groupBy("station", "obs_date").agg(F.max("value").alias("max_value"))
            .withColumn("year", F.year("obs_date")))
    w = Window.partitionBy("year").orderBy(F.desc("max_value"))
    return (days.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("year", F.col("rank").cast("int").alias("rank"), "station", "obs_date", "max_value"))


HOTTEST_STATION_DAYS_TOP10_SQL = """
WITH d AS (SELECT station, obs_date, max(value) AS max_value FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
     r AS (SELECT CAST(year(obs_date) AS INT) AS year,
                  CAST(rank() OVER (PARTITION BY year(obs_date) ORDER BY max_value DESC) AS INT) AS rank,
                  station, obs_date, max_value FROM d)
SELECT * FROM r WHERE rank <= 10
"""


def warm_spells(temp: DataFrame, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with daily maximum above the threshold."""
    days = (usable_readings(temp).groupBy("station", "obs_date").agg(F.max("value").alias("max_value"))
            .withColumn("warm", F.col("max_value") > F.lit(float(threshold))))
    runs = day_runs(days, "warm", [F.max("max_value").alias("peak")])
    return runs.where(F.col("n_days") >= min_days).select("station", "start_date", "end_date", "n_days", "peak")


WARM_SPELLS_SQL = """
WITH d AS (SELECT station, obs_date, max(value) AS mx FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2 HAVING max(value) > 25),
     g AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INT) AS grp FROM d)
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INT) AS n_days, max(mx) AS peak
FROM g GROUP BY station, grp HAVING count(*) >= 3
"""


def frost_days_per_year(temp: DataFrame) -> DataFrame:
    days = daily_extremes(temp).withColumn("year", F.year("obs_date"))
    return days.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("min_value") < 0.0).alias("frost_days"))


FROST_DAYS_PER_YEAR_SQL = """
WITH d AS (SELECT station, obs_date, min(value) AS mn FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT station, CAST(year(obs_date) AS INT) AS year, count(*) AS n_days, CAST(count_if(mn < 0) AS BIGINT) AS frost_days
FROM d GROUP BY 1, 2
"""


def growing_degree_days(temp: DataFrame, base: float = 5.0) -> DataFrame:
    days = daily_extremes(temp).withColumn("year", F.year("obs_date"))
    return days.groupBy("station", "year").agg(
        F.sum(F.greatest(F.col("midrange") - F.lit(float(base)), F.lit(0.0))).alias("gdd"),
        F.count(F.lit(1)).alias("n_days"))


GROWING_DEGREE_DAYS_SQL = """
WITH d AS (SELECT station, obs_date, (max(value) + min(value)) / 2 AS mid FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT station, CAST(year(obs_date) AS INT) AS year, sum(greatest(mid - 5.0, 0.0)) AS gdd, count(*) AS n_days
FROM d GROUP BY 1, 2
"""


def rolling_7day_mean(temp: DataFrame, days_back: int = 6) -> DataFrame:
    """Mean daily midrange over each observed day and the ``days_back`` calendar
    days before it; the window ranges over day numbers, not rows."""
    days = daily_extremes(temp).withColumn("_day", F.unix_date("obs_date"))
    w = Window.partitionBy("station").orderBy("_day").rangeBetween(-days_back, 0)
    return days.select("station", "obs_date", F.avg("midrange").over(w).alias("mean_7d"),
                       F.count(F.lit(1)).over(w).cast("int").alias("n_days"))


ROLLING_7DAY_MEAN_SQL = """
WITH d AS (SELECT station, obs_date, (max(value) + min(value)) / 2 AS mid FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT a.station, a.obs_date, avg(b.mid) AS mean_7d, CAST(count(*) AS INT) AS n_days
FROM d a JOIN d b ON a.station = b.station AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY 1, 2
"""


def station_temperature_trend(temp: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of yearly mean on year, per decade, for stations with
    at least ``min_years`` years."""
    yearly = station_yearly_means(temp)
    return (yearly.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 (F.regr_slope("mean_value", F.col("year").cast("double")) * 10).alias("slope_per_decade"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .where(F.col("n_years") >= min_years))


STATION_TEMPERATURE_TREND_SQL = """
WITH y AS (SELECT station, CAST(year(obs_date) AS INT) AS year, avg(value) AS mv FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT station, count(*) AS n_years, regr_slope(mv, CAST(year AS DOUBLE)) * 10 AS slope_per_decade,
       min(year) AS first_year, max(year) AS last_year
FROM y GROUP BY station HAVING count(*) >= 10
"""


def year_over_year_change(temp: DataFrame) -> DataFrame:
    """Yearly mean beside the previous calendar year's; NULL when that year has none."""
    yearly = station_yearly_means(temp)
    w = Window.partitionBy("station").orderBy("year")
    prev_year, prev_mean = F.lag("year").over(w), F.lag("mean_value").over(w)
    return (yearly.select("station", "year", "mean_value",
                          F.when(prev_year == F.col("year") - 1, prev_mean).alias("prev_mean"))
            .withColumn("change", F.col("mean_value") - F.col("prev_mean")))


YEAR_OVER_YEAR_CHANGE_SQL = """
WITH y AS (SELECT station, CAST(year(obs_date) AS INT) AS year, avg(value) AS mean_value FROM temperature_readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT a.station, a.year, a.mean_value, b.mean_value AS prev_mean, a.mean_value - b.mean_value AS change
FROM y a LEFT JOIN y b ON a.station = b.station AND b.year = a.year - 1
"""


def temperature_histogram(temp: DataFrame) -> DataFrame:
    """Usable readings per year and one-degree bin; infinite values, which no bin holds, are counted under a null bin."""
    df = usable_readings(temp).select(F.year("obs_date").alias("year"), F.floor("value").try_cast("int").alias("bin"))
    return df.groupBy("year", "bin").agg(F.count(F.lit(1)).alias("n_readings"))


TEMPERATURE_HISTOGRAM_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(floor(value) AS INT) AS bin, count(*) AS n_readings
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""


def temperature_precipitation_correlation(temp: DataFrame, precip: DataFrame, min_days: int = 30) -> DataFrame:
    """Pearson correlation of daily maximum temperature and daily precipitation
    per station over shared days; NULL when either series is constant."""
    days = station_daily_weather(temp, precip)
    x, y = F.col("max_temp"), F.col("precip_total")
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    # corr() itself fails on a constant series, even behind when().
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (days.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.when(constant, F.lit(None).cast("double")).otherwise(correlation).alias("correlation"))
            .where(F.col("n_days") >= min_days))


TEMPERATURE_PRECIPITATION_CORRELATION_SQL = """
WITH d AS (""" + STATION_DAILY_WEATHER_SQL + """)
SELECT station, count(*) AS n_days,
       CASE WHEN min(max_temp) = max(max_temp) OR min(precip_total) = max(precip_total) THEN NULL
            ELSE corr(max_temp, precip_total) END AS correlation
FROM d GROUP BY station HAVING count(*) >= 30
"""


def station_coverage_by_year(temp: DataFrame) -> DataFrame:
    """Readings, observed days and first and last day per station-year,
    counted from daily rows so no distinct count over raw readings is needed."""
    days = (usable_readings(temp).groupBy("station", "obs_date").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("year", F.year("obs_date")))
    return days.groupBy("station", "year").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_days"),
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"))


STATION_COVERAGE_BY_YEAR_SQL = """
SELECT station, CAST(year(obs_date) AS INT) AS year, count(*) AS n_readings, count(DISTINCT obs_date) AS n_days,
       min(obs_date) AS first_day, max(obs_date) AS last_day
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""



def dry_spells(precip: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive observed days whose total,
    rounded to 6 decimals, is exactly zero; ties go to the earliest run."""
    from stationframe.operators.runs import longest_run
    days = daily_totals(precip).withColumn("dry", F.col("total") == 0.0)
    return longest_run(day_runs(days, "dry"))


DRY_SPELLS_SQL = """
WITH d AS (SELECT station, obs_date FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value)
           GROUP BY 1, 2 HAVING round(sum(value), 6) = 0),
     g AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INT) AS grp FROM d),
     r AS (SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INT) AS n_days
           FROM g GROUP BY station, grp)
SELECT station, start_date, end_date, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY n_days DESC, start_date) AS rn FROM r) WHERE rn = 1
"""


def monthly_precipitation_normals(precip: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Per station and calendar month, the mean of its monthly precipitation
    totals over the years of the period in which it reported that month."""
    from stationframe.operators.aggregates import station_monthly_totals
    totals = station_monthly_totals(precip, first_year, last_year)
    return totals.groupBy("station", "month").agg(
        F.avg("total").alias("normal_total"), F.count(F.lit(1)).alias("n_years"))


MONTHLY_PRECIPITATION_NORMALS_SQL = """
WITH m AS (SELECT station, year(obs_date) AS y, CAST(month(obs_date) AS INT) AS month, sum(value) AS total
           FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value)
             AND obs_date BETWEEN DATE '1961-01-01' AND DATE '1990-12-31' GROUP BY 1, 2, 3)
SELECT station, month, avg(total) AS normal_total, count(*) AS n_years FROM m GROUP BY 1, 2
"""
