"""Loading landed text files: typed readings, station positions, quarantined
lines and a per-file manifest that spots files delivered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.operators.landing import line_verdicts, parsed_lines

READING_COLUMNS = ["file", "line_no", "station", "obs_date", "obs_hour", "value", "quality"]


def load_temperature_lines(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines, "temperature").where(F.col("reason").isNull()).select(*READING_COLUMNS)


def load_precipitation_lines(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines, "precipitation").where(F.col("reason").isNull()).select(*READING_COLUMNS)


def load_station_lines(lines: DataFrame) -> DataFrame:
    return (parsed_lines(lines, "stations").where(F.col("reason").isNull())
            .select("file", "line_no", "station", "lat", "lon"))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    return (line_verdicts(lines).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "kind", "reason"))


def landed_file_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: kind, line counts, and the smallest other file
    of the same kind with the same text on every line number.

    Files are grouped by a content fingerprint (line count and two independent
    order-free hash sums of (line_no, line)). Only files that share one are then
    compared with their group's first file, text by text, so equality is exact and
    no group is expanded into all its pairs.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line", "line_no").cast("decimal(38,0)")
    files = (line_verdicts(lines).groupBy("file", "kind")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("reason").isNull()).alias("n_good"),
                  F.sum(h1).alias("h1"), F.sum(h2).alias("h2")))
    alike = Window.partitionBy("kind", "n_lines", "h1", "h2")
    candidates = (files.withColumn("first_file", F.min("file").over(alike)).withColumn("n_alike", F.count(F.lit(1)).over(alike))
                  .where(F.col("n_alike") > 1).select("file", "first_file", "n_lines"))
    is_first = F.col("file") == F.col("first_file")
    # How often each text stands on a line number, in a file and in its group's first file.
    texts = (lines.join(candidates, "file").repartition("first_file", "line_no")
             .groupBy("first_file", "line_no", "line", "file", "n_lines").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("n_first", F.max(F.when(is_first, F.col("n"))).over(Window.partitionBy("first_file", "line_no", "line"))))
    same = (texts.where(F.col("n") == F.col("n_first")).groupBy("file", "first_file", "n_lines").agg(F.sum("n").alias("n_same"))
            .where(F.col("n_same") == F.col("n_lines")))
    second = F.min(F.when(~is_first, F.col("file"))).over(Window.partitionBy("first_file"))
    repeats = same.select("file", F.when(is_first, second).otherwise(F.col("first_file")).alias("duplicate_of"))
    return (files.join(repeats, "file", "left")
            .select("file", "kind", "n_lines", "n_good", (F.col("n_lines") - F.col("n_good")).alias("n_bad"), "duplicate_of"))


def _loader_sql(kind: str, min_fields: int) -> str:
    return f"""
WITH l AS (SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '^﻿', ''), '^\\s+|\\s+$', '', 'g'), ';') AS f
           FROM reading_lines WHERE starts_with(file, 'landing/{kind}/')),
     p AS (SELECT file, line_no, f[1] AS station,
                  CASE WHEN regexp_full_match(coalesce(f[2], ''), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                       THEN try_strptime(f[2], '%Y-%m-%d')::DATE END AS obs_date,
                  CASE WHEN regexp_matches(coalesce(f[3], ''), '^[0-9]{{2}}:') THEN CAST(substr(f[3], 1, 2) AS INT) END AS obs_hour,
                  f[4] AS v, CASE WHEN len(f) >= 5 THEN f[5] END AS quality, len(f) AS n FROM l)
SELECT file, line_no, station, obs_date, obs_hour, CAST(v AS DOUBLE) AS value, quality FROM p
WHERE n >= {min_fields} AND station <> 'station' AND obs_date IS NOT NULL AND obs_hour <= 24
  AND regexp_full_match(coalesce(v, ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""


LOAD_TEMPERATURE_LINES_SQL = _loader_sql("temperature", 5)
LOAD_PRECIPITATION_LINES_SQL = _loader_sql("precipitation", 4)

LOAD_STATION_LINES_SQL = """
WITH l AS (SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '^﻿', ''), '^\\s+|\\s+$', '', 'g'), ';') AS f
           FROM reading_lines WHERE starts_with(file, 'landing/stations/'))
SELECT file, line_no, f[1] AS station, CAST(f[4] AS DOUBLE) AS lat, CAST(f[5] AS DOUBLE) AS lon FROM l
WHERE len(f) >= 5 AND f[1] <> 'station'
  AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(f[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""

LANDED_FILE_MANIFEST_SQL = """
WITH k AS (SELECT file, regexp_extract(file, '^landing/([^/]+)/', 1) AS kind, count(*) AS n_lines,
                  string_agg(CAST(line_no AS VARCHAR) || chr(31) || line, chr(30) ORDER BY line_no) AS body
           FROM reading_lines GROUP BY file),
     g AS (SELECT file FROM (""" + LOAD_TEMPERATURE_LINES_SQL + """)
           UNION ALL SELECT file FROM (""" + LOAD_PRECIPITATION_LINES_SQL + """)
           UNION ALL SELECT file FROM (""" + LOAD_STATION_LINES_SQL + """)),
     n AS (SELECT file, count(*) AS n_good FROM g GROUP BY file)
SELECT k.file, k.kind, k.n_lines, coalesce(n.n_good, 0)::BIGINT AS n_good, (k.n_lines - coalesce(n.n_good, 0))::BIGINT AS n_bad,
       (SELECT min(o.file) FROM k o WHERE o.kind = k.kind AND o.file <> k.file AND o.body = k.body) AS duplicate_of
FROM k LEFT JOIN n ON k.file = n.file
"""

STREAM_INGEST_READING_LINES_SQL = """
SELECT DISTINCT 'temperature' AS kind, station, obs_date, obs_hour, value, quality FROM (""" + LOAD_TEMPERATURE_LINES_SQL + """)
UNION SELECT DISTINCT 'precipitation', station, obs_date, obs_hour, value, quality FROM (""" + LOAD_PRECIPITATION_LINES_SQL + """)
"""
