"""Readers for ';'-separated text files without header or quoting.

Lines are read as text and split with built-in expressions instead of the CSV
reader: a stray '"' stays an ordinary character and surplus fields are ignored.
Conversions use ANSI casts, so a header, short line, empty measure or
impossible date fails the job once the column is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.columns import obs_hour


def read_delimited(spark: SparkSession, path: str, fields: dict[str, int], sep: str = ";") -> DataFrame:
    """Text lines of ``path`` split on ``sep``; ``fields`` maps column names to
    1-based field positions. A missing field fails the job."""
    parts = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(*[F.element_at(parts, pos).alias(name) for name, pos in fields.items()])


def with_numeric(df: DataFrame, **types: str) -> DataFrame:
    """Converts text columns to the given numeric types; text that does not
    convert fails the job when the column is evaluated, whatever the session's
    ANSI setting."""
    for name, type_name in types.items():
        converted = F.col(name).cast(type_name)
        df = df.withColumn(name, F.when(converted.isNull(), F.raise_error(
            F.concat(F.lit(f"not a {type_name} in {name}: "), F.coalesce(F.col(name), F.lit("NULL")))))
            .otherwise(converted))
    return df


def with_date(df: DataFrame, column: str, name: str = "obs_date") -> DataFrame:
    """Year-month-day text as a date; unpadded parts pass, impossible dates fail."""
    parsed = F.try_to_date(F.col(column), "y-M-d")
    return df.withColumn(name, F.when(parsed.isNull(), F.raise_error(
        F.concat(F.lit("not a date: "), F.coalesce(F.col(column), F.lit("NULL"))))).otherwise(parsed))


def _readings(spark: SparkSession, path: str, with_quality: bool) -> DataFrame:
    fields = {"station": 1, "date": 2, "obs_time": 3, "value": 4}
    if with_quality:
        fields["quality"] = 5
    df = with_numeric(with_date(read_delimited(spark, path, fields), "date"), value="double")
    df = df.withColumn("obs_hour", obs_hour("obs_time"))
    df = with_numeric(df, obs_hour="int")
    cols = ["station", "obs_date", "obs_time", "obs_hour", "value"]
    if with_quality:
        cols.append("quality")
    return df.select(*cols)


def read_temperature(spark: SparkSession, path: str) -> DataFrame:
    """station, obs_date, obs_time, obs_hour, value, quality from temperature text."""
    return _readings(spark, path, True)


def read_precipitation(spark: SparkSession, path: str) -> DataFrame:
    """station, obs_date, obs_time, obs_hour, value from precipitation text."""
    return _readings(spark, path, False)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """station, lat, lon from fields 1, 4 and 5 of station text."""
    df = read_delimited(spark, path, {"station": 1, "lat": 4, "lon": 5})
    return with_numeric(df, lat="double", lon="double")


def read_region_stations(spark: SparkSession, path: str, region: str | None = None) -> DataFrame:
    """Station ids of one region's list, one per line (field 1)."""
    df = read_delimited(spark, path, {"station": 1})
    return df.withColumn("region", F.lit(region)) if region is not None else df


def register_views(**tables: DataFrame) -> None:
    """Names DataFrames as temporary views for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
