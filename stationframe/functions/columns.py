"""Column expressions for readings: usable measures, calendar parts and thresholds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(value: str | Column = "value") -> Column:
    """True when a measure is neither NULL nor NaN."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNotNull() & ~F.isnan(c)


def year_bounds(first_year: int, last_year: int, column: str = "obs_date") -> Column:
    """Calendar years first_year..last_year, inclusive, written as date bounds.

    Bounds on the date column itself reach the Parquet scan as pushed filters,
    where ``year(obs_date) BETWEEN ...`` would not.
    """
    first_year, last_year = validate_years(first_year, last_year)
    return (F.col(column) >= F.lit(dt.date(first_year, 1, 1))) & (
        F.col(column) <= F.lit(dt.date(last_year, 12, 31)))


def validate_years(first_year: int, last_year: int) -> tuple[int, int]:
    if isinstance(first_year, bool) or isinstance(last_year, bool):
        raise TypeError("years must be integers")
    first_year, last_year = int(first_year), int(last_year)
    if not 1 <= first_year <= 9999 or not 1 <= last_year <= 9999:
        raise ValueError("years must lie in 1..9999")
    if first_year > last_year:
        raise ValueError(f"first year {first_year} is after last year {last_year}")
    return first_year, last_year


def obs_year(column: str = "obs_date") -> Column:
    return F.year(column).alias("year")


def obs_month(column: str = "obs_date") -> Column:
    return F.month(column).alias("month")


def obs_hour(column: str = "obs_time") -> Column:
    """Hour of day from the first two characters of a HH:MM:SS time."""
    return F.substring(F.col(column), 1, 2).cast("int")


def round6(c: Column) -> Column:
    """Round to 6 decimals so that summation order never decides a comparison."""
    return F.round(c, 6) + F.lit(0.0)


def observation_time(date_col: str = "obs_date", time_col: str = "obs_time") -> Column:
    """The moment a reading was taken: its date at its time of day."""
    return F.to_timestamp_ntz(F.concat_ws(" ", F.col(date_col).cast("string"), F.col(time_col)))
