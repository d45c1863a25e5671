"""A store of current readings that landed files are loaded into, each file once.

A run writes its readings, bad lines and file names to a folder of its own and then one
commit: a small table that names the folders which make up the store from now on. Readers go by the
last finished commit. So all tables change together, and a run that stops anywhere before has changed
nothing: the next one loads the same files again. Nothing is overwritten or removed.

Readings lie in parts by kind and year. A run rewrites only the parts that its files touch.
One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.operators.dedupe import latest_deliveries
from stationframe.operators.landing import judged_reading_lines
from stationframe.plans.maintenance import hadoop_fs
from stationframe.session import stored

KEY = ["kind", "station", "obs_date", "obs_time"]
READINGS = "kind string, station string, obs_date date, obs_time string, value double, quality string, file string, line_no bigint"
BAD_LINES = "file string, line_no bigint, line string, reason string"


def _commits(spark: SparkSession, store: str) -> tuple[list[int], int]:
    """The finished commits in order, and a number that no commit has yet, finished or not."""
    fs, path, jvm = hadoop_fs(spark, f"{store}/commits")
    if not fs.exists(path):
        return [], 0
    found = {int(s.getPath().getName()): s.getPath() for s in fs.listStatus(path)}
    done = [n for n, p in found.items() if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(done), max(found, default=-1) + 1


def _contents(spark: SparkSession, store: str) -> dict[tuple[str, str], str]:
    """The folder of each part of each table as of the last finished commit: some hundred parts and two rows for each run."""
    done, _ = _commits(spark, store)
    if not done:
        return {}
    return {(r["table"], r["part"]): r["path"] for r in spark.read.parquet(f"{store}/commits/{done[-1]}").collect()}


def _commit(spark: SparkSession, store: str, contents: dict[tuple[str, str], str]) -> None:
    _, number = _commits(spark, store)
    rows = [(table, part, path) for (table, part), path in contents.items()]
    spark.createDataFrame(rows, "table string, part string, path string").coalesce(1).write.parquet(f"{store}/commits/{number}")


def _read(spark: SparkSession, store: str, contents: dict[tuple[str, str], str], table: str, schema: str, parts: set | None = None) -> DataFrame:
    paths = [f"{store}/{path}" for (t, part), path in contents.items() if t == table and (parts is None or part in parts)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write_readings(readings: DataFrame, store: str, run: str, parts: set[str]) -> dict[tuple[str, str], str]:
    part = F.concat_ws("-", "kind", F.year("obs_date").cast("string"))
    readings.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{store}/{run}/readings")
    return {("readings", p): f"{run}/readings/part={p}" for p in parts}


def _parts(readings: DataFrame) -> set[str]:
    """The parts that hold the readings; the calendar bounds their number."""
    return {f"{r.kind}-{r.year}" for r in readings.select("kind", F.year("obs_date").alias("year")).distinct().collect()}


def start_store(spark: SparkSession, store: str, temp: DataFrame, precip: DataFrame) -> None:
    """Begins a store with the current readings of both tables. A store that has a commit already stays as it is."""
    if _contents(spark, store):
        return
    current = [latest_deliveries(df).select(F.lit(kind).alias("kind"), "station", "obs_date", "obs_time", "value", "quality",
                                            F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"))
               for kind, df in (("temperature", temp), ("precipitation", precip))]
    readings = stored(current[0].unionByName(current[1]))
    _commit(spark, store, {("started", ""): ""} | _write_readings(readings, store, f"run-{uuid.uuid4().hex}", _parts(readings)))


def load_landed_files(spark: SparkSession, store: str, lines: DataFrame) -> bool:
    """Loads the temperature and precipitation files among ``lines`` that the store has not loaded; False if there are none.

    A landed reading replaces a stored one of the same kind, station, date and time of day. Among landed ones the
    greatest file name wins, then the greatest line number, in whatever order files are loaded. Bad lines are set aside.
    """
    contents, run = _contents(spark, store), f"run-{uuid.uuid4().hex}"
    known = _read(spark, store, contents, "files", "file string")
    fresh = stored(lines.where("file like 'landing/temperature/%' or file like 'landing/precipitation/%'").select("file").distinct()
                   .join(known, "file", "left_anti"))
    if fresh.isEmpty():
        return False
    judged = stored(judged_reading_lines(lines.join(fresh, "file", "left_semi")))
    good = judged.where("reason is null").select(*[c.split()[0] for c in READINGS.split(", ")])
    touched = _parts(good)
    winner = F.max(F.struct("file", "line_no", "value", "quality")).alias("w")  # a stored reading has no file and sorts first
    merged = (_read(spark, store, contents, "readings", READINGS, touched).unionByName(good).groupBy(*KEY).agg(winner)
              .select(*KEY, "w.value", "w.quality", "w.file", "w.line_no"))
    changed = _write_readings(merged, store, run, touched)
    judged.where("reason is not null").select("file", "line_no", "line", "reason").write.parquet(f"{store}/{run}/bad_lines")
    fresh.write.parquet(f"{store}/{run}/files")
    _commit(spark, store, contents | changed | {("bad_lines", run): f"{run}/bad_lines", ("files", run): f"{run}/files"})
    return True


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """The current readings of both kinds, each with the file and line it came from if it landed."""
    return _read(spark, store, _contents(spark, store), "readings", READINGS)


def bad_lines(spark: SparkSession, store: str) -> DataFrame:
    """Every line of the loaded files that no reading could be made of."""
    return _read(spark, store, _contents(spark, store), "bad_lines", BAD_LINES)


MERGE_LANDED_READINGS_SQL = """
WITH s AS (SELECT 'temperature' AS kind, * FROM temperature_readings UNION ALL SELECT 'precipitation', * FROM precipitation_readings),
     l AS (SELECT file, line_no, regexp_extract(file, '^landing/([^/]+)/', 1) AS kind,
                  string_split(regexp_replace(regexp_replace(line, '^\uFEFF', ''), '^\\s+|\\s+$', '', 'g'), ';') AS f FROM reading_lines),
     g AS (SELECT kind, f[1] AS station, CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(f[2], '%Y-%m-%d')::DATE END AS obs_date,
                  f[3] AS obs_time, f[4] AS v, CASE WHEN len(f) >= 5 THEN f[5] END AS quality, file, line_no FROM l
           WHERE (kind = 'temperature' AND len(f) >= 5 OR kind = 'precipitation' AND len(f) >= 4) AND f[1] <> 'station'
             AND regexp_matches(f[3], '^([01][0-9]|2[0-4]):') AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
     a AS (SELECT kind, station, obs_date, obs_time, value, quality, NULL AS file, NULL AS line_no, loaded_at,
                  CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 2 ELSE 1 END AS sort FROM s
           UNION ALL SELECT kind, station, obs_date, obs_time, CAST(v AS DOUBLE), quality, file, line_no, NULL, 1 FROM g WHERE obs_date IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY kind, station, obs_date, obs_time ORDER BY file DESC NULLS LAST, line_no DESC NULLS LAST,
                  loaded_at DESC, sort DESC, value DESC, quality DESC) AS rn FROM a)
SELECT kind, station, obs_date, obs_time, value, quality, file, line_no FROM r WHERE rn = 1
"""
