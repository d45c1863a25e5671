"""The streaming jobs. Each ``run_*`` function starts its queries, processes
everything available and returns the result table as a DataFrame; calling it
again with the same ``out`` folder resumes from the saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.columns import observation_time, round6, usable
from stationframe.operators.landing import parsed_lines
from stationframe.operators.joins import region_members

READING_TUPLE = ["kind", "station", "obs_date", "obs_hour", "value", "quality"]


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by=None):
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def _batch_table_sink(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update"):
    """Writes each micro-batch's changed rows to ``path/batch_id=N``; a replayed
    batch overwrites its own folder, so restarts never double count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (df.writeStream.outputMode(output_mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _compacted_upto(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the latest finished compaction of a batch table."""
    from stationframe.plans.maintenance import hadoop_fs
    fs, p, jvm = hadoop_fs(spark, f"{path}/_compacted")
    if not fs.exists(p):
        return None
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def read_batch_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a table written by micro-batches: per key, the row
    of the latest batch. After a compaction only the compacted rows and the
    batches after it are read (the batch id is a partition column)."""
    upto = _compacted_upto(spark, path)
    df = spark.read.parquet(path)
    if upto is not None:
        base = spark.read.parquet(f"{path}/_compacted/upto={upto}").withColumn("batch_id", F.lit(upto))
        df = base.unionByName(df.where(F.col("batch_id") > upto))
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(*keys, "r.*")


def compact_batch_table(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Writes the current rows as one snapshot covering every batch so far, so
    later reads skip the older batch folders; returns the covered batch id.
    Nothing is deleted, and a compaction that stops half way is ignored."""
    current = read_batch_table(spark, path, keys)
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")
    return upto


def _good_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parts, bad = [], []
    for kind in ("temperature", "precipitation"):
        p = parsed_lines(lines, kind)
        parts.append(p.where(F.col("reason").isNull()).select(F.lit(kind).alias("kind"), *READING_TUPLE[1:]))
        bad.append(p.where(F.col("reason").isNotNull()).select("file", "line_no", "line", F.lit(kind).alias("kind"),
                                                                "reason"))
    return parts[0].unionByName(parts[1]), bad[0].unionByName(bad[1])


def run_ingest_reading_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Good temperature and precipitation lines into a readings table
    partitioned by kind and year, each reading tuple stored once; bad lines
    into a quarantine table. ``lines`` is a stream of landed lines."""
    good, bad = _good_readings(lines)
    readings = good.dropDuplicates(READING_TUPLE).withColumn("year", F.year("obs_date"))
    q1 = _file_sink(readings, f"{out}/readings", f"{out}/_checkpoints/readings", ["kind", "year"])
    q2 = _file_sink(bad, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    _await(q1, q2)
    return spark.read.schema(readings.schema).parquet(f"{out}/readings").select(*READING_TUPLE)


def run_late_reading_quarantine(spark: SparkSession, temp: DataFrame, out: str,
                                max_delay_hours: float = 48.0) -> DataFrame:
    """On-time readings to the main table, readings stored more than
    ``max_delay_hours`` after they were taken to a quarantine table."""
    delay = F.timestamp_diff("MICROSECOND", observation_time(), F.col("loaded_at")) / F.lit(3_600_000_000.0)
    rows = temp.withColumn("delay_hours", delay)
    late = rows.where(F.col("delay_hours") > F.lit(float(max_delay_hours)))
    on_time = rows.where(~(F.col("delay_hours") > F.lit(float(max_delay_hours)))).drop("delay_hours")
    q1 = _file_sink(late, f"{out}/late", f"{out}/_checkpoints/late")
    q2 = _file_sink(on_time, f"{out}/readings", f"{out}/_checkpoints/readings")
    _await(q1, q2)
    return spark.read.parquet(f"{out}/late")


def run_station_daily_extremes(spark: SparkSession, temp: DataFrame, out: str) -> DataFrame:
    """Daily minimum, maximum and count per station-day, updated as readings
    arrive, late ones included (no watermark: every day stays updatable)."""
    agg = (temp.where(usable("value")).groupBy("station", "obs_date")
           .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                F.count(F.lit(1)).alias("n_readings")))
    _await(_batch_table_sink(agg, f"{out}/daily", f"{out}/_checkpoints/daily"))
    cur = read_batch_table(spark, f"{out}/daily", ["station", "obs_date"])
    return cur.select("station", "obs_date", "min_value", "max_value",
                      ((F.col("max_value") + F.col("min_value")) / 2).alias("midrange"), "n_readings")


def run_monthly_reading_counts(spark: SparkSession, temp: DataFrame, out: str, threshold: float = 10.0) -> DataFrame:
    agg = (temp.where(usable("value"))
           .groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_readings"),
                F.count_if(F.col("value") > F.lit(float(threshold))).alias("n_above")))
    _await(_batch_table_sink(agg, f"{out}/monthly", f"{out}/_checkpoints/monthly"))
    return read_batch_table(spark, f"{out}/monthly", ["year", "month"])


def run_regional_daily_precipitation(spark: SparkSession, precip: DataFrame, region_stations: DataFrame,
                                     out: str) -> DataFrame:
    """Daily totals per region from the stations listed for it. State is kept per
    (region, day, station), so the regional total and station count are exact
    whatever the order in which readings arrive."""
    members = region_members(region_stations)
    agg = (precip.where(usable("value")).join(members, "station", "inner")
           .groupBy("region", "obs_date", "station").agg(F.sum("value").alias("total")))
    _await(_batch_table_sink(agg, f"{out}/station_days", f"{out}/_checkpoints/station_days"))
    cur = read_batch_table(spark, f"{out}/station_days", ["region", "obs_date", "station"])
    return cur.groupBy("region", "obs_date").agg(round6(F.sum("total")).alias("total"),
                                                 F.count(F.lit(1)).alias("n_stations"))


def run_forecast_requests(spark: SparkSession, requests: DataFrame, temp: DataFrame, stations: DataFrame,
                          out: str) -> DataFrame:
    """Answers each arriving request once from the stored history. Requests
    already answered in an earlier batch are skipped, and each batch's
    answers go to their own folder, so a replay after a restart overwrites
    instead of appending twice."""
    from stationframe.operators.kernel import cached_history, running_history
    from stationframe.plans.forecast import kernel_forecast_batch

    results = f"{out}/answers"
    # The history's running totals are written once for all micro-batches; each
    # batch then only does per-date and per-place work.
    history = cached_history(running_history(temp))

    def answer(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"])
        try:
            done = spark.read.parquet(results).where(F.col("batch_id") != batch_id).select("request_id").distinct()
            fresh = fresh.join(done, "request_id", "left_anti")
        except Exception as exc:  # no answers written yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        kernel_forecast_batch(temp, stations, fresh, history=history).write.mode("overwrite").parquet(
            f"{results}/batch_id={batch_id}")

    q = (requests.writeStream.foreachBatch(answer).option("checkpointLocation", f"{out}/_checkpoints/answers")
         .trigger(availableNow=True).start())
    _await(q)
    try:
        return spark.read.parquet(results).drop("batch_id")
    except Exception as exc:  # the stream held no requests at all
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], "request_id bigint, target_hour int, pred_sum double, pred_product double")
