"""Parsing of landed ';'-separated text lines into typed rows.

Lines are cleaned (a leading byte-order mark and surrounding white space
dropped), split on ';' without quoting, and checked field by field with
built-in expressions; a line that fails any check is kept aside with a reason
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("temperature", "precipitation", "stations")

# A plain decimal number written with '.', optionally signed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A year-month-day date, with or without zero padding.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A time of day starting with a two-digit hour and ':'.
HOUR_PATTERN = r"^([0-9]{2}):"


def kind_of(file: str | Column = "file") -> Column:
    """The kind of a landed file: the folder after 'landing/'."""
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(c, r"^landing/([^/]+)/", 1)


def clean_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, "^﻿", "")
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_fields(df: DataFrame) -> DataFrame:
    """Adds ``f`` (the fields of the cleaned line) and ``n_fields``."""
    return (df.withColumn("f", F.split(clean_line("line"), ";", -1))
            .withColumn("n_fields", F.size("f")))


def _field(i: int) -> Column:
    return F.get(F.col("f"), i - 1)


def _decimal_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def _reading_date() -> Column:
    text = _field(2)
    return F.when(F.coalesce(text.rlike(DATE_PATTERN), F.lit(False)), F.try_to_date(text, "y-M-d"))


def _reading_hour() -> Column:
    text = F.regexp_extract(F.coalesce(_field(3), F.lit("")), HOUR_PATTERN, 1)
    return F.when(text != "", text.cast("int"))


def _reading_fault(min_fields: int) -> Column:
    """Why a reading line is refused; NULL for a good one."""
    return (F.when(F.col("n_fields") < min_fields, F.lit("too few fields"))
            .when(_field(1) == "station", F.lit("header"))
            .when(_reading_date().isNull(), F.lit("bad date"))
            .when(_reading_hour().isNull() | (_reading_hour() > 24), F.lit("bad time"))
            .when(~_decimal_ok(_field(4)), F.lit("bad value")))


def _station_fault() -> Column:
    """Why a station line is refused; NULL for a good one."""
    return (F.when(F.col("n_fields") < 5, F.lit("too few fields"))
            .when(_field(1) == "station", F.lit("header"))
            .when(~_decimal_ok(_field(4)), F.lit("bad latitude"))
            .when(~_decimal_ok(_field(5)), F.lit("bad longitude")))


def parse_reading_lines(lines: DataFrame, min_fields: int) -> DataFrame:
    """Reading lines with every parsed column and a ``reason`` that is NULL for a
    good line. ``min_fields`` is 5 for temperature and 4 for precipitation."""
    df, reason = split_fields(lines), _reading_fault(min_fields)
    return df.select(
        "file", "line_no", "line", _field(1).alias("station"), _reading_date().alias("obs_date"),
        _reading_hour().alias("obs_hour"), F.when(reason.isNull(), _field(4).cast("double")).alias("value"),
        F.when(F.col("n_fields") >= 5, _field(5)).alias("quality"), reason.alias("reason"))


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Station lines with station, lat and lon and a ``reason`` NULL for a good line."""
    df, reason = split_fields(lines), _station_fault()
    return df.select("file", "line_no", "line", _field(1).alias("station"),
                     F.when(reason.isNull(), _field(4).cast("double")).alias("lat"),
                     F.when(reason.isNull(), _field(5).cast("double")).alias("lon"),
                     reason.alias("reason"))


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(F.col("file").startswith(f"landing/{kind}/"))


def parsed_lines(lines: DataFrame, kind: str) -> DataFrame:
    df = lines_of_kind(lines, kind)
    if kind == "temperature":
        return parse_reading_lines(df, 5)
    if kind == "precipitation":
        return parse_reading_lines(df, 4)
    if kind == "stations":
        return parse_station_lines(df)
    raise ValueError(f"unknown kind {kind!r}")


def line_verdicts(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, kind, reason) for every line of a known kind,
    reason NULL when the kind's loader accepts the line. All kinds are judged in one pass."""
    kind = F.col("kind")
    reason = (F.when(kind == "temperature", _reading_fault(5))
              .when(kind == "precipitation", _reading_fault(4))
              .otherwise(_station_fault()))
    return (split_fields(lines.withColumn("kind", kind_of()).where(kind.isin(*KINDS)))
            .select("file", "line_no", "line", "kind", reason.alias("reason")))


def judged_reading_lines(lines: DataFrame) -> DataFrame:
    """Temperature and precipitation lines in one pass, with every parsed column, the time of day as written,
    and a ``reason`` that is NULL for a good line."""
    kind, verdict = F.col("kind"), F.col("reason")
    reason = F.when(kind == "temperature", _reading_fault(5)).otherwise(_reading_fault(4))
    judged = split_fields(lines.withColumn("kind", kind_of()).where(kind.isin("temperature", "precipitation"))).withColumn("reason", reason)
    return judged.select("file", "line_no", "line", "kind", _field(1).alias("station"), _reading_date().alias("obs_date"), _field(3).alias("obs_time"),
                         F.when(verdict.isNull(), _field(4).cast("double")).alias("value"), _field(5).alias("quality"), "reason")
