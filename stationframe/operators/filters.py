"""Row filters on readings and on aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.functions.columns import year_bounds


def filter_years(df: DataFrame, first_year: int, last_year: int, column: str = "obs_date") -> DataFrame:
    """Rows whose date falls in first_year..last_year, as bounds the scan can use."""
    return df.where(year_bounds(first_year, last_year, column))


def filter_above(df: DataFrame, threshold: float, column: str = "value") -> DataFrame:
    """Rows whose exact value is strictly above the threshold."""
    return df.where(F.col(column) > F.lit(float(threshold)))


def filter_truncated(df: DataFrame, threshold: int, inclusive: bool, column: str = "value") -> DataFrame:
    """Rows whose value truncated toward zero is above (or at least) the threshold; infinite values keep their sign.

    Written as a bound on the value itself, which the scan can use. Truncation reaches a whole
    number t from t on if t is positive, and from just above t - 1 on otherwise.
    """
    least = int(threshold) + (0 if inclusive else 1)
    return df.where(F.col(column) >= float(least) if least > 0 else F.col(column) > float(least - 1))


def filter_bands(df: DataFrame, **bands: tuple[float, float]) -> DataFrame:
    """Rows (usually aggregates) whose named columns all lie in closed ranges."""
    cond = F.lit(True)
    for column, (low, high) in bands.items():
        cond = cond & F.col(column).between(float(low), float(high))
    return df.where(cond)


def history_before(df: DataFrame, date, column: str = "obs_date") -> DataFrame:
    """Rows dated strictly before ``date``; a literal date reaches the scan."""
    d = date if isinstance(date, dt.date) else dt.date.fromisoformat(str(date))
    return df.where(F.col(column) < F.lit(d))


def sample_readings(df: DataFrame, fraction: float = 1.0, seed: int = 0) -> DataFrame:
    """Bernoulli sample without replacement, repeatable for a seed.

    Each row of a stored table is decided by the seed, its file and its place in
    the file, however the files are split, so repeated rows are decided one by one. A table
    that is not read from files is sampled as Spark has it partitioned.
    """
    if fraction >= 1:
        return df
    place = F.pmod(F.xxhash64(F.lit(int(seed)), "_metadata.file_name", "_metadata.row_index"), F.lit(2**32))
    try:
        return df.where(place < int(fraction * 2**32))
    except AnalysisException:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=int(seed))
