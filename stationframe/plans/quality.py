"""Data-quality reports: registry repeats, unknown stations, spans, duplicates,
late arrivals, implausible values and quality flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.functions.columns import observation_time, usable
from stationframe.operators.aggregates import usable_readings
from stationframe.operators.dedupe import latest_deliveries
from stationframe.operators.registry import clean_registry, validate_registry
from stationframe.operators.sizing import dealt
from stationframe.plans.climate import station_monthly_mean

READING_COLUMNS = ["station", "obs_date", "obs_time", "value", "quality", "loaded_at"]


def _sources(temp: DataFrame, precip: DataFrame) -> DataFrame:
    return (temp.withColumn("source", F.lit("temperature"))
            .unionByName(precip.withColumn("source", F.lit("precipitation"))))


def validate_station_registry(stations: DataFrame) -> DataFrame:
    return validate_registry(stations)


VALIDATE_STATION_REGISTRY_SQL = """
WITH v AS (SELECT station, station_name, height, lat, lon, readings_from, readings_to, elevation, count(*) AS k
           FROM stations GROUP BY ALL)
SELECT station, sum(k)::BIGINT AS n_rows, count(*) AS n_versions, count(DISTINCT (lat, lon)) > 1 AS positions_conflict
FROM v GROUP BY station HAVING sum(k) > 1
"""


def clean_station_registry(stations: DataFrame) -> DataFrame:
    return clean_registry(stations)


CLEAN_STATION_REGISTRY_SQL = """
WITH v AS (SELECT DISTINCT station, station_name, height, lat, lon, readings_from, readings_to, elevation FROM stations)
SELECT * FROM v WHERE station IN (SELECT station FROM v GROUP BY station HAVING count(*) = 1)
"""


def readings_unknown_stations(temp: DataFrame, precip: DataFrame, region_stations: DataFrame,
                              stations: DataFrame) -> DataFrame:
    """Per source, ids that the registry lacks, with their row counts. Each
    source is counted per station first, so the anti-join sees one row per id."""
    counts = (_sources(temp.select("station"), precip.select("station"))
              .unionByName(region_stations.select("station").withColumn("source", F.lit("region")))
              .groupBy("source", "station").agg(F.count(F.lit(1)).alias("n_rows")))
    known = stations.select("station").distinct()
    return counts.join(known, "station", "left_anti").select("source", "station", "n_rows")


READINGS_UNKNOWN_STATIONS_SQL = """
WITH c AS (SELECT 'temperature' AS source, station FROM temperature_readings
           UNION ALL SELECT 'precipitation', station FROM precipitation_readings
           UNION ALL SELECT 'region', station FROM region_stations)
SELECT source, station, count(*) AS n_rows FROM c WHERE station NOT IN (SELECT station FROM stations) GROUP BY 1, 2
"""


def readings_outside_station_span(temp: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings dated before a station's first registered day or after its last."""
    spans = clean_registry(stations).select(
        "station", F.to_date("readings_from").alias("from_date"), F.to_date("readings_to").alias("to_date"))
    rows = _sources(temp.select("station", "obs_date"), precip.select("station", "obs_date"))
    outside = (rows.join(spans, "station", "inner")
               .where((F.col("obs_date") < F.col("from_date"))
                      | (F.col("to_date").isNotNull() & (F.col("obs_date") > F.col("to_date")))))
    return outside.groupBy("source", "station").agg(
        F.count(F.lit(1)).alias("n_outside"), F.min("obs_date").alias("first_outside"),
        F.max("obs_date").alias("last_outside"))


READINGS_OUTSIDE_STATION_SPAN_SQL = """
WITH v AS (SELECT DISTINCT * FROM stations),
     c AS (SELECT * FROM v WHERE station IN (SELECT station FROM v GROUP BY station HAVING count(*) = 1)),
     r AS (SELECT 'temperature' AS source, station, obs_date FROM temperature_readings
           UNION ALL SELECT 'precipitation', station, obs_date FROM precipitation_readings)
SELECT source, r.station, count(*) AS n_outside, min(obs_date) AS first_outside, max(obs_date) AS last_outside
FROM r JOIN c ON r.station = c.station
WHERE obs_date < CAST(c.readings_from AS DATE) OR (c.readings_to IS NOT NULL AND obs_date > CAST(c.readings_to AS DATE))
GROUP BY 1, 2
"""


def duplicate_readings_report(temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Per source and station: rows, exact repeats and reading keys with
    conflicting values. The readings are dealt out once, by reading key; whole
    rows and keys are both counted where they then lie. The number of tasks
    follows that of the readings, so that a task's memory does not grow with the tables.

    Grouping treats NULL = NULL and NaN = NaN. A key holds two different values
    when its smallest and largest value differ (NaN sorts above all numbers)
    or when it holds both NULL and non-NULL values.
    """
    rows = dealt(_sources(temp.select(*READING_COLUMNS), precip.select(*READING_COLUMNS)),
                 temp.count() + precip.count(), "source", "station", "obs_date", "obs_time")
    distinct_rows = rows.groupBy("source", *READING_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    v = F.col("value")
    per_key = distinct_rows.groupBy("source", "station", "obs_date", "obs_time").agg(
        F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        ((F.min(v) != F.max(v)) | ((F.count(v) > 0) & (F.count(v) < F.count(F.lit(1))))).alias("conflict"))
    return per_key.groupBy("source", "station").agg(
        F.sum("n_rows").alias("n_rows"), (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeats"),
        F.count_if(F.coalesce(F.col("conflict"), F.lit(False))).alias("n_conflicting_keys"))


def late_arrivals_report(temp: DataFrame, precip: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Per source and observation month: rows, rows stored more than
    ``max_delay_hours`` after they were taken, and the largest delay."""
    rows = _sources(temp.select("obs_date", "obs_time", "loaded_at"),
                    precip.select("obs_date", "obs_time", "loaded_at"))
    delay = F.timestamp_diff("MICROSECOND", observation_time(), F.col("loaded_at")) / F.lit(3_600_000_000.0)
    df = rows.select("source", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"),
                     delay.alias("delay"))
    return df.groupBy("source", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > F.lit(float(max_delay_hours))).alias("n_late"),
        F.max("delay").alias("max_delay_hours"))


LATE_ARRIVALS_REPORT_SQL = """
WITH r AS (SELECT 'temperature' AS source, obs_date, obs_time, loaded_at FROM temperature_readings
           UNION ALL SELECT 'precipitation', obs_date, obs_time, loaded_at FROM precipitation_readings),
     d AS (SELECT source, obs_date,
                  epoch_us(loaded_at) - epoch_us(obs_date + CAST(obs_time AS TIME)) AS us FROM r)
SELECT source, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(*) AS n_rows,
       CAST(count_if(us > 48 * 3600 * 1000000::BIGINT) AS BIGINT) AS n_late, max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2, 3
"""

# Plausible ranges, closed, per source: degrees Celsius and millimetres.
VALUE_RANGES = {"temperature": (-60.0, 50.0), "precipitation": (0.0, 500.0)}


def plausible_readings(readings: DataFrame, source: str | None = None) -> DataFrame:
    """Readings that :func:`value_range_outliers` does not flag. Without ``source``, a column of that name tells each reading's."""
    if source is None:
        temperature, precipitation = (F.col("value").between(*VALUE_RANGES[name]) for name in ("temperature", "precipitation"))
        return readings.where(F.when(F.col("source") == "temperature", temperature).otherwise(precipitation))
    low, high = VALUE_RANGES[source]
    return readings.where(F.col("value").between(low, high))


def value_range_outliers(temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Rows whose value is NULL, NaN or outside its source's plausible range."""
    parts = []
    for source, df in (("temperature", temp), ("precipitation", precip)):
        low, high = VALUE_RANGES[source]
        v = F.col("value")
        problem = (F.when(v.isNull(), F.lit("null")).when(F.isnan(v), F.lit("nan"))
                   .when(v < low, F.lit("low")).when(v > high, F.lit("high")))
        parts.append(df.select(F.lit(source).alias("source"), "station", "obs_date", "obs_time", "value",
                               "loaded_at", problem.alias("problem")).where(F.col("problem").isNotNull()))
    return parts[0].unionByName(parts[1])


VALUE_RANGE_OUTLIERS_SQL = """
WITH r AS (SELECT 'temperature' AS source, *, -60.0 AS lo, 50.0 AS hi FROM temperature_readings
           UNION ALL SELECT 'precipitation', *, 0.0, 500.0 FROM precipitation_readings),
     p AS (SELECT source, station, obs_date, obs_time, value, loaded_at,
                  CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
                       WHEN value < lo THEN 'low' WHEN value > hi THEN 'high' END AS problem FROM r)
SELECT * FROM p WHERE problem IS NOT NULL
"""


def quality_flag_summary(temp: DataFrame, precip: DataFrame) -> DataFrame:
    rows = _sources(temp.select("obs_date", "quality", "value"), precip.select("obs_date", "quality", "value"))
    return (rows.withColumn("year", F.year("obs_date"))
            .groupBy("source", "year", "quality")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~usable("value")).alias("n_null_value")))


QUALITY_FLAG_SUMMARY_SQL = """
WITH r AS (SELECT 'temperature' AS source, obs_date, quality, value FROM temperature_readings
           UNION ALL SELECT 'precipitation', obs_date, quality, value FROM precipitation_readings)
SELECT source, CAST(year(obs_date) AS INT) AS year, quality, count(*) AS n_rows,
       CAST(count_if(value IS NULL OR isnan(value)) AS BIGINT) AS n_null_value
FROM r GROUP BY 1, 2, 3
"""


def station_reporting_gaps(temp: DataFrame) -> DataFrame:
    from stationframe.operators.runs import longest_gaps
    days = usable_readings(temp).select("station", "obs_date").distinct()
    return longest_gaps(days)


def station_activity_status(stations: DataFrame, temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Each agreed registry row beside the span of its usable readings in both tables."""
    readings = _sources(usable_readings(temp).select("station", "obs_date"),
                        usable_readings(precip).select("station", "obs_date"))
    activity = readings.groupBy("station").agg(
        F.min("obs_date").alias("first_reading"), F.max("obs_date").alias("last_reading"),
        F.count(F.lit(1)).alias("n_readings"))
    registry = clean_registry(stations).select("station", F.to_date("readings_to").alias("to_date"))
    closed = F.col("to_date").isNotNull()
    return (registry.join(activity, "station", "left")
            .select("station", "first_reading", "last_reading",
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    closed.alias("closed"),
                    (closed & F.coalesce(F.col("last_reading") > F.col("to_date"), F.lit(False))).alias("reports_after_close")))


STATION_ACTIVITY_STATUS_SQL = """
WITH v AS (SELECT DISTINCT * FROM stations),
     c AS (SELECT * FROM v WHERE station IN (SELECT station FROM v GROUP BY station HAVING count(*) = 1)),
     r AS (SELECT station, obs_date FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
           UNION ALL SELECT station, obs_date FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value)),
     a AS (SELECT station, min(obs_date) AS first_reading, max(obs_date) AS last_reading, count(*) AS n FROM r GROUP BY 1)
SELECT c.station, a.first_reading, a.last_reading, coalesce(a.n, 0)::BIGINT AS n_readings,
       c.readings_to IS NOT NULL AS closed,
       coalesce(c.readings_to IS NOT NULL AND a.last_reading > CAST(c.readings_to AS DATE), false) AS reports_after_close
FROM c LEFT JOIN a ON c.station = a.station
"""


def upsert_readings(readings: DataFrame) -> DataFrame:
    return latest_deliveries(readings)


def _upsert_sql(table: str) -> str:
    return f"""
SELECT station, obs_date, obs_time, value, quality, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
                               ORDER BY loaded_at DESC,
                                        CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 2 ELSE 1 END DESC,
                                        value DESC, quality DESC) AS rn
  FROM {table}) WHERE rn = 1
"""


UPSERT_TEMPERATURE_READINGS_SQL = _upsert_sql("temperature_readings")
UPSERT_PRECIPITATION_READINGS_SQL = _upsert_sql("precipitation_readings")


def station_monthly_mean_current(temp: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Station monthly means over the current table, where a correction replaces
    the earlier delivery and an exact repeat counts once."""
    return station_monthly_mean(latest_deliveries(temp), first_year, last_year)


STATION_MONTHLY_MEAN_CURRENT_SQL = """
WITH c AS (""" + UPSERT_TEMPERATURE_READINGS_SQL + """)
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station, avg(value) AS mean_value
FROM c WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3 ORDER BY year DESC, month DESC, station DESC
"""


STATION_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, obs_date FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)),
     p AS (SELECT station, lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS prev, obs_date FROM d),
     g AS (SELECT station, prev, obs_date, CAST(obs_date - prev - 1 AS INT) AS gap_days FROM p WHERE prev IS NOT NULL),
     b AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY gap_days DESC, prev) AS rn FROM g)
SELECT station, gap_days, CASE WHEN gap_days > 0 THEN prev + 1 END AS gap_start,
       CASE WHEN gap_days > 0 THEN obs_date - 1 END AS gap_end
FROM b WHERE rn = 1
"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH r AS (SELECT 'temperature' AS source, * FROM temperature_readings
           UNION ALL SELECT 'precipitation', * FROM precipitation_readings),
     g AS (SELECT source, station, obs_date, obs_time, value, quality, loaded_at, count(*) AS k FROM r GROUP BY ALL),
     s AS (SELECT source, station, sum(k)::BIGINT AS n_rows, (sum(k) - count(*))::BIGINT AS n_repeats FROM g GROUP BY 1, 2),
     v AS (SELECT DISTINCT source, station, obs_date, obs_time, value FROM g),
     c AS (SELECT source, station, count(*) AS n FROM (SELECT source, station, obs_date, obs_time FROM v
           GROUP BY ALL HAVING count(*) >= 2) GROUP BY 1, 2)
SELECT s.source, s.station, n_rows, n_repeats, coalesce(c.n, 0)::BIGINT AS n_conflicting_keys
FROM s LEFT JOIN c USING (source, station)
"""


def station_monthly_precipitation_current(precip: DataFrame) -> DataFrame:
    """Monthly precipitation totals over the current table, where a correction
    replaces the earlier delivery and an exact repeat counts once."""
    from stationframe.plans.climate import station_monthly_precipitation
    return station_monthly_precipitation(latest_deliveries(precip))


STATION_MONTHLY_PRECIPITATION_CURRENT_SQL = """
WITH c AS (""" + UPSERT_PRECIPITATION_READINGS_SQL + """)
SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       round(sum(value), 6) AS total, count(DISTINCT obs_date) AS n_days
FROM c WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
"""
