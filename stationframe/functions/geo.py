"""Distance, season and hour gaps and the Gaussian kernel of the forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by the forecast's great-circle distance.
EARTH_RADIUS_KM = 6367.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM, swap_axes: bool = False) -> Column:
    """Great-circle distance in km between two points in decimal degrees.

    ``swap_axes=True`` treats each latitude as a longitude and each longitude as a
    latitude (the "as written" forecast variant keeps that axis order).
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    if swap_axes:
        lat1, lon1, lat2, lon2 = lon1, lat1, lon2, lat2
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push a just above 1 for antipodal points; asin would give NaN.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def gaussian(gap: Column, bandwidth) -> Column:
    """exp(-(gap / h)^2), without factor 1/2 or normalising constant."""
    h = F.lit(float(bandwidth)) if isinstance(bandwidth, (int, float)) else _col(bandwidth)
    return F.exp(-F.pow(gap / h, 2))


def season_gap_calendar(obs_date, target_date) -> Column:
    """min(a, 365 - a) for a = |day of year of obs_date - day of year of target|."""
    a = F.abs(F.dayofyear(_col(obs_date)) - F.dayofyear(_col(target_date)))
    return F.least(a, F.lit(365) - a)


def season_gap_elapsed(obs_date, target_date) -> Column:
    """Elapsed days mod 365, folded: a when a <= 183, otherwise 366 - a."""
    a = F.pmod(F.datediff(_col(target_date), _col(obs_date)), F.lit(365))
    return F.when(a <= 183, a).otherwise(F.lit(366) - a)


def season_gap(obs_date, target_date, season: str = "calendar") -> Column:
    if season == "calendar":
        return season_gap_calendar(obs_date, target_date)
    if season == "elapsed":
        return season_gap_elapsed(obs_date, target_date)
    raise ValueError(f"unknown season mode {season!r}")


def hour_gap(target_hour, observed_hour) -> Column:
    """Distance on a 24-hour clock: min(b, 24 - b), b = |target - observed|."""
    b = F.abs(_col(target_hour) - _col(observed_hour))
    return F.least(b, F.lit(24) - b)
