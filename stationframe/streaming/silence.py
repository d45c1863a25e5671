"""Stations that fall silent, reported while the feed still runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.columns import observation_time

EPOCH = dt.datetime(1970, 1, 1)


def _moment() -> Column:
    """The reading's moment as an instant, whatever time zone the session has."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", F.lit(EPOCH), observation_time()))


def run_silent_stations(spark: SparkSession, feed: DataFrame, out: str, silent_hours: int = 72, late_hours: int = 48) -> DataFrame:
    """Appends ``station`` and ``silent_since``, its last reading, to ``out/silences`` for each silence of more than ``silent_hours``.

    Only readings that arrive within ``late_hours`` of being taken count; later ones neither end nor begin a silence.
    A station's readings form a session that a silence ends. The watermark trails the newest
    reading of any station by ``late_hours``. A session behind it can no longer grow: it is reported once and its state dropped,
    so the state holds one session per active station. Calling this again with the same
    ``out`` goes on from the saved progress. ``feed`` must come in the order of arrival; within a file the order does not matter.
    """
    arrived = F.timestamp_diff("MICROSECOND", observation_time(), F.col("loaded_at"))
    in_time = feed.where(arrived.between(0, late_hours * 3_600_000_000)).select("station", _moment().alias("moment"))
    # A reading exactly ``silent_hours`` later still belongs to the session.
    gap = f"{silent_hours} hours 1 second"
    silences = (in_time.withWatermark("moment", f"{late_hours} hours")
                .groupBy("station", F.session_window("moment", gap)).agg(F.max(F.unix_seconds("moment")).alias("last"))
                .select("station", (F.lit(EPOCH) + F.make_dt_interval(secs=F.col("last"))).alias("silent_since")))
    query = (silences.writeStream.format("parquet").outputMode("append").option("path", f"{out}/silences")
             .option("checkpointLocation", f"{out}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("station string, silent_since timestamp_ntz").parquet(f"{out}/silences")


SILENT_STATIONS_SQL = """
WITH r AS (SELECT DISTINCT station, obs_date + CAST(obs_time AS TIME) AS t FROM temperature_readings
           WHERE loaded_at BETWEEN obs_date + CAST(obs_time AS TIME) AND obs_date + CAST(obs_time AS TIME) + INTERVAL 48 HOURS),
     n AS (SELECT station, t, lead(t) OVER (PARTITION BY station ORDER BY t) AS following, max(t) OVER () AS newest FROM r)
SELECT station, t AS silent_since FROM n
WHERE (following IS NULL OR following > t + INTERVAL 72 HOURS) AND newest > t + INTERVAL 120 HOURS
"""
