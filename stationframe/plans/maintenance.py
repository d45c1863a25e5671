"""Keeping stored tables current: appending answers once, loading landed files
once, merging deliveries and positions, and refreshing only touched months.

Tables are written as numbered snapshots (``<table>/version=N``). A snapshot
counts once Spark has finished writing it (its ``_SUCCESS`` marker exists);
a run that stops half way leaves an unmarked folder that readers skip and the
next run overwrites, so every step can simply be run again after a failure.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.operators.dedupe import merge_deliveries
from stationframe.operators.landing import parsed_lines
from stationframe.operators.aggregates import station_monthly_means
from stationframe.session import shared_dir

READING_COLUMNS = ["station", "obs_date", "obs_time", "value", "quality", "loaded_at"]


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of the finished snapshots of ``table``, ascending."""
    fs, p, jvm = hadoop_fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest finished snapshot, or None when there is none yet."""
    versions = committed_versions(spark, table)
    return spark.read.parquet(f"{table}/version={versions[-1]}") if versions else None


def write_next_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Writes ``df`` as the next snapshot and returns its number. A half-written
    folder of that number from an earlier failed run is overwritten."""
    versions = committed_versions(df.sparkSession, table)
    n = versions[-1] + 1 if versions else 0
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table}/version={n}")
    return n


def merge_into_current(spark: SparkSession, table: str, deliveries: DataFrame) -> DataFrame:
    """Merges new reading deliveries into the current readings table (latest
    delivery wins per key) and returns the new current table."""
    current = read_current(spark, table)
    merged = merge_deliveries(current, deliveries) if current is not None else merge_deliveries(
        deliveries.limit(0), deliveries)
    write_next_version(merged, table)
    return read_current(spark, table)


def append_new_answers(spark: SparkSession, answers: DataFrame, table: str, key: str = "request_id") -> int:
    """Appends forecast answers for keys the table does not hold yet, so a
    rerun after a stop never answers a request twice. Returns rows appended."""
    fs, p, _ = hadoop_fs(spark, table)
    fresh = answers
    if fs.exists(p):
        try:
            done = spark.read.parquet(table).select(key).distinct()
            fresh = answers.join(done, key, "left_anti")
        except Exception as exc:
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    shared_dir(spark)
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(table)
    return n


def _batch_id(files: DataFrame) -> str | None:
    """A name for a set of file names, independent of their order: the count
    and two independent hash sums, computed by Spark; None for an empty set."""
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("file").cast("decimal(38,0)")).alias("h1"),
                    F.sum(F.hash("file").cast("decimal(38,0)")).alias("h2")).first()
    if not row.n:
        return None
    return "b" + hashlib.sha256(f"{row.n}:{row.h1}:{row.h2}".encode("utf-8")).hexdigest()[:16]


def load_new_files(spark: SparkSession, lines: DataFrame, kind: str, out: str) -> DataFrame:
    """Loads the landed files of ``kind`` not loaded before: good rows go to
    ``out/rows``, bad lines to ``out/quarantine``, and the file names to
    ``out/loaded``, all under a batch id derived from the set of new files.

    A run that stops before recording its files reruns with the same new
    files, hence the same batch id, and overwrites its own output instead of
    adding it twice. If more files have landed meanwhile, its output stays
    unrecorded and is never read. Returns all rows of recorded batches.
    """
    of_kind = lines.where(F.col("file").startswith(f"landing/{kind}/"))
    loaded_path = f"{out}/loaded"
    fs, p, _ = hadoop_fs(spark, loaded_path)
    shared_dir(spark)
    new = of_kind.select("file").distinct()
    if fs.exists(p):
        new = new.join(spark.read.parquet(loaded_path).select("file"), "file", "left_anti")
    new = new.checkpoint(eager=True)
    batch = _batch_id(new)
    if batch is not None:
        parsed = parsed_lines(of_kind.join(new, "file", "left_semi"), kind)
        parsed.where(F.col("reason").isNull()).drop("line", "reason").write.mode("overwrite").parquet(
            f"{out}/rows/batch={batch}")
        parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason").write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch={batch}")
        new.write.mode("overwrite").parquet(f"{loaded_path}/batch={batch}")
    if not fs.exists(p):
        return parsed_lines(of_kind, kind).where(F.col("reason").isNull()).drop("line", "reason").limit(0)
    recorded = spark.read.parquet(loaded_path).select("batch").distinct()
    return spark.read.parquet(f"{out}/rows").join(recorded, "batch", "left_semi").drop("batch")


def merge_station_positions(registry: DataFrame, positions: DataFrame) -> DataFrame:
    """The registry with positions from landed station lines: a listed id takes
    the position of its last line (greatest file, then line number); ids new
    to the registry get a row with only id and position."""
    latest = (positions.groupBy("station")
              .agg(F.max_by(F.struct("lat", "lon"), F.struct("file", "line_no")).alias("p"))
              .select("station", F.col("p.lat").alias("new_lat"), F.col("p.lon").alias("new_lon")))
    merged = registry.join(latest, "station", "full_outer")
    cols = []
    for f in registry.schema.fields:
        if f.name == "lat":
            cols.append(F.coalesce("new_lat", "lat").alias("lat"))
        elif f.name == "lon":
            cols.append(F.coalesce("new_lon", "lon").alias("lon"))
        else:
            cols.append(F.col(f.name))
    return merged.select(*cols)


def refresh_monthly_means(means: DataFrame, current: DataFrame, deliveries: DataFrame,
                          first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Station monthly means over the current table after ``deliveries`` were
    merged into it, recomputing only the station-months the deliveries touch.

    ``means`` are the previous results (year, month, station, mean_value) and
    ``current`` the readings table after the merge.
    """
    touched = (deliveries.select("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
               .distinct())
    kept = means.join(touched, ["station", "year", "month"], "left_anti")
    rows = (current.withColumn("year", F.year("obs_date")).withColumn("month", F.month("obs_date"))
            .join(touched, ["station", "year", "month"], "left_semi"))
    fresh = (station_monthly_means(rows.drop("year", "month"), first_year, last_year)
             .select("year", "month", "station", "mean_value"))
    return kept.select("year", "month", "station", "mean_value").unionByName(fresh)

