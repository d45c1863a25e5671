"""Declared schemas of the stored tables and their Parquet readers.

Reading with a declared schema skips inference, fails on a changed file and lets
Spark push column pruning and date filters into the Parquet scan.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("readings_from", T.TimestampNTZType()),
    T.StructField("readings_to", T.TimestampNTZType()),
    T.StructField("elevation", T.DoubleType()),
])

REGION_STATIONS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("station", T.StringType()),
])

READING_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("hours", T.ArrayType(T.IntegerType())),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TABLES = {
    "temperature_readings": READINGS_SCHEMA,
    "precipitation_readings": READINGS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "region_stations": REGION_STATIONS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "forecast_request_inbox": FORECAST_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str) -> SimpleNamespace:
    """All stored tables of a folder, as attributes named after the tables."""
    return SimpleNamespace(**{name: read_table(spark, folder, name) for name in TABLES})
