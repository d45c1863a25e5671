"""How each job's result is written: its file order and layout.

Queries return unordered DataFrames, so no job pays for a global sort it does
not need; the order a result file must have is applied by the writer, inside
the single partition that holds the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.sources import sinks


def _desc(*cols: str) -> list[tuple[str, str]]:
    return [(c, "desc") for c in cols]


def order_columns(name: str) -> list[Column] | None:
    """The sort columns of a job's result file, or None if it has no order."""
    spec = WRITTEN_ORDER.get(name)
    if not spec:
        return None
    return [F.desc(c) if direction == "desc" else F.asc(c) for c, direction in spec]


# Row order of the result file, for jobs whose file has one.
WRITTEN_ORDER = {
    "yearly_extremes": _desc("max_value", "year"),
    "yearly_max_stations": _desc("value", "year", "station"),
    "yearly_min_stations": _desc("value", "year", "station"),
    "monthly_exceedances": _desc("year", "month"),
    "monthly_reading_counts": _desc("n_readings", "year", "month"),
    "monthly_stations_at_least": _desc("year", "month"),
    "monthly_stations_above": _desc("n_stations", "year", "month"),
    "station_monthly_mean": _desc("year", "month", "station"),
    "station_monthly_midrange": _desc("mean_value", "year", "month", "station"),
    "screen_stations_by_reading": [("station", "asc")],
    "screen_stations_by_day": _desc("station"),
    "regional_monthly_precipitation": _desc("year", "month"),
    "regional_monthly_precipitation_joined": _desc("year", "month"),
    "kernel_forecast": _desc("target_hour"),
    "kernel_forecast_as_written": _desc("target_hour"),
}

# Partition columns of jobs written as Parquet tables.
TABLE_LAYOUT = {
    "station_daily_extremes": ["year"],
    "clean_station_registry": [],
    "value_range_outliers": ["source"],
    "temperature_neighbour_check": ["suspect"],
    "kernel_forecast_batch": [],
    "upsert_temperature_readings": ["year"],
    "upsert_precipitation_readings": ["year"],
}


def ordered(name: str, df: DataFrame) -> DataFrame:
    """The result sorted as its file is written (unchanged if it has no order)."""
    order = order_columns(name)
    return df.orderBy(*order) if order else df


def write_result(name: str, df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Writes a job's result in its layout: one ';'-separated file for the reports
    that have a written order, else a Parquet table, written in parallel. Fails if
    ``path`` exists unless ``overwrite`` is set for a table."""
    if name not in WRITTEN_ORDER:
        parts = TABLE_LAYOUT.get(name, [])
        if "year" in parts and "year" not in df.columns:
            df = df.withColumn("year", F.year("obs_date"))
        sinks.write_table(df, path, parts or None, overwrite)
    else:
        sinks.write_single_file(df, path, order_columns(name))
