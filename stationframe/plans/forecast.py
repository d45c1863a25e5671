"""Temperature forecasts by kernel regression: one place, many requests, a
month of days, a map, a backtest and a bandwidth search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.columns import obs_hour, usable
from stationframe.functions.geo import gaussian, haversine_km, season_gap
from stationframe.operators.filters import sample_readings
from stationframe.operators.kernel import DEFAULT_HOURS, forecast, grid_sums, hour_predictions, running_history
from stationframe.operators.registry import require_positions, station_positions
from stationframe.plans.spatial import DEFAULT_PLACE

DEFAULT_DATE = dt.date(2013, 1, 24)

def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _hours(hours) -> list[int]:
    out = sorted({int(h) for h in hours})
    if any(h < 0 or h > 24 for h in out):
        raise ValueError("target hours must lie in 0..24")
    return out


def _dates(spark: SparkSession, dates, h_days) -> DataFrame:
    """(target_date, h_days) for each named date and season bandwidth."""
    return (spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in dates])).alias("target_date"))
            .select("target_date", F.explode(F.array(*[F.lit(float(h)) for h in h_days])).alias("h_days")))


def kernel_forecast(temp: DataFrame, stations: DataFrame, lat: float = DEFAULT_PLACE[0], lon: float = DEFAULT_PLACE[1],
                    date=DEFAULT_DATE, hours=DEFAULT_HOURS, h_km: float = 100.0, h_days: float = 5.0,
                    h_hours: float = 2.5, season: str = "calendar", swap_axes: bool = False,
                    fraction: float = 1.0, seed: int = 0) -> DataFrame:
    """Forecast at one place and date for each target hour, with summed and
    multiplied kernels, from every usable reading dated before the date.

    ``fraction`` below 1 forecasts from a Bernoulli sample of the readings
    (repeatable for ``seed``), for quick trials; 1 keeps every reading.
    """
    spark = temp.sparkSession
    date = _as_date(date)
    if not 0.0 < float(fraction) <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    if float(fraction) < 1.0:
        temp = sample_readings(temp, fraction, seed)
    places = spark.range(1).select(
        F.col("id").alias("place"), F.lit(float(lat)).alias("lat"), F.lit(float(lon)).alias("lon"),
        F.lit(date).alias("target_date"), F.lit(float(h_km)).alias("h_km"), F.lit(float(h_days)).alias("h_days"))
    preds = forecast(temp, stations, places, [(h, h_hours) for h in _hours(hours)], season=season, swap_axes=swap_axes, before=date)
    return preds.select("target_hour", "pred_sum", "pred_product")


def kernel_forecast_as_written(temp: DataFrame, stations: DataFrame, **params) -> DataFrame:
    """The one-place forecast with latitude and longitude swapped in the distance
    and the season gap taken from elapsed days modulo 365."""
    return kernel_forecast(temp, stations, season="elapsed", swap_axes=True, **params)


def kernel_forecast_batch(temp: DataFrame, stations: DataFrame, requests: DataFrame, h_km: float = 100.0,
                          h_days: float = 5.0, h_hours: float = 2.5, history: DataFrame | None = None) -> DataFrame:
    """Forecasts for every request: its place, date and hours (NULL means the
    default hours; repeats count once; an empty list gives no rows).
    ``history`` may give the running totals of ``temp``, kept from an earlier call."""
    places = requests.select(F.col("request_id").alias("place"), "lat", "lon", "target_date",
                             F.lit(float(h_km)).alias("h_km"), F.lit(float(h_days)).alias("h_days"))
    default = F.array(*[F.lit(h) for h in DEFAULT_HOURS])
    targets = (requests.select(F.col("request_id").alias("place"),
                               F.explode(F.coalesce(F.col("hours"), default)).alias("target_hour"))
               .where(F.col("target_hour").isNotNull())
               .distinct().withColumn("h_hours", F.lit(float(h_hours))))
    preds = forecast(temp, stations, places, targets, history=running_history(temp) if history is None else history)
    return preds.select(F.col("place").alias("request_id"), "target_hour", "pred_sum", "pred_product")


def forecast_request_status(temp: DataFrame, inbox: DataFrame) -> DataFrame:
    """Per delivered request: its deliveries, whether it can be answered, why not, and
    how many answers it must have in the end.

    A request asks for its distinct hours, or the default ones if it names no list. It
    has no answer if it asks for none or no usable reading is older than its date.
    """
    requests = inbox.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.any_value(F.struct("target_date", "hours")).alias("r"))
    asked = F.size(F.array_distinct(F.array_compact(F.coalesce("r.hours", F.array(*[F.lit(h) for h in DEFAULT_HOURS])))))
    first_day = temp.where(usable()).agg(F.min("obs_date")).scalar()
    return (requests.withColumn("asked", asked.cast("long")).withColumn("no_hours", F.col("asked") == 0)
            .withColumn("no_history", F.coalesce(first_day >= F.col("r.target_date"), F.lit(True)))
            .withColumn("answered", ~F.col("no_hours") & ~F.col("no_history"))
            .select("request_id", "n_deliveries", "answered", "no_hours", "no_history",
                    F.when(F.col("answered"), F.col("asked")).otherwise(F.lit(0)).cast("long").alias("n_answers")))


def requests_to_check(status: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests whose stored ``answers`` are fewer or more than their status asks for,
    with both numbers; answers to a request that was never delivered are surplus."""
    stored = answers.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_stored"))
    both = status.select("request_id", "n_answers").join(stored, "request_id", "full_outer")
    return both.na.fill(0, ["n_answers", "n_stored"]).where(F.col("n_answers") != F.col("n_stored"))


def kernel_forecast_days(temp: DataFrame, stations: DataFrame, first=dt.date(2013, 1, 1), last=dt.date(2013, 1, 31),
                         lat: float = DEFAULT_PLACE[0], lon: float = DEFAULT_PLACE[1], hours=DEFAULT_HOURS,
                         h_km: float = 100.0, h_days: float = 5.0, h_hours: float = 2.5) -> DataFrame:
    """Forecasts at one place for every day of a date range, each day from the
    history before it."""
    spark = temp.sparkSession
    first, last = _as_date(first), _as_date(last)
    n_days = (last - first).days + 1
    if n_days < 1:
        raise ValueError("empty date range")
    places = spark.range(n_days).select(
        F.col("id").alias("place"), F.lit(float(lat)).alias("lat"), F.lit(float(lon)).alias("lon"),
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("target_date"),
        F.lit(float(h_km)).alias("h_km"), F.lit(float(h_days)).alias("h_days"))
    preds = forecast(temp, stations, places, [(h, h_hours) for h in _hours(hours)], history=running_history(temp, last))
    return (preds.join(places.select("place", "target_date"), "place")
            .select("target_date", "target_hour", "pred_sum", "pred_product"))


def kernel_forecast_map(temp: DataFrame, stations: DataFrame, lat_range=(55.0, 69.0), lon_range=(11.0, 24.0),
                        step: float = 0.5, date=DEFAULT_DATE, hour: int = 12, h_km: float = 100.0,
                        h_days: float = 5.0, h_hours: float = 2.5) -> DataFrame:
    """Forecast at every point of a regular grid for one date and hour."""
    spark = temp.sparkSession
    date = _as_date(date)
    n_lat = int(round((lat_range[1] - lat_range[0]) / step)) + 1
    n_lon = int(round((lon_range[1] - lon_range[0]) / step)) + 1
    grid = spark.range(n_lat * n_lon).select(
        F.col("id").alias("place"),
        (F.lit(lat_range[0]) + F.lit(step) * F.floor(F.col("id") / n_lon)).alias("lat"),
        (F.lit(lon_range[0]) + F.lit(step) * (F.col("id") % n_lon)).alias("lon"),
        F.lit(date).alias("target_date"), F.lit(float(h_km)).alias("h_km"), F.lit(float(h_days)).alias("h_days"))
    preds = forecast(temp, stations, grid, [(hour, h_hours)], _dates(spark, [date], [h_days]), before=date)
    return preds.join(grid.select("place", "lat", "lon"), "place").select("lat", "lon", "pred_sum", "pred_product")


def _test_points(temp: DataFrame, stations: DataFrame, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Usable readings dated first..last, and each day's stations with their registered
    position (an unregistered or conflicting station fails the job)."""
    rows = (temp.where(usable("value") & (F.col("obs_date") >= F.lit(first)) & (F.col("obs_date") <= F.lit(last)))
            .select("station", "obs_date", "obs_time", obs_hour().alias("obs_hour"), "value"))
    return rows, require_positions(rows.select("station", "obs_date").distinct(), station_positions(stations), "test reading")


def kernel_forecast_backtest(temp: DataFrame, stations: DataFrame, date=DEFAULT_DATE, h_km: float = 100.0,
                             h_days: float = 5.0, h_hours: float = 2.5) -> DataFrame:
    """Each usable reading taken on the date beside the forecast for its station's
    position and hour, from the history before the date."""
    date = _as_date(date)
    rows, located = _test_points(temp, stations, date, date)
    places = located.select(F.col("station").alias("place"), "lat", "lon",
                            F.lit(date).alias("target_date"), F.lit(float(h_km)).alias("h_km"),
                            F.lit(float(h_days)).alias("h_days"))
    preds = forecast(temp, stations, places, [(h, h_hours) for h in range(24)], _dates(temp.sparkSession, [date], [h_days]), before=date)
    preds = preds.select(F.col("place").alias("station"), F.col("target_hour").alias("obs_hour"), "pred_sum", "pred_product")
    return (rows.join(preds, ["station", "obs_hour"], "inner")
            .select("station", "obs_time", "value", "pred_sum", "pred_product",
                    (F.col("pred_sum") - F.col("value")).alias("err_sum"),
                    (F.col("pred_product") - F.col("value")).alias("err_product")))


# Bandwidths searched: km, days and hours, three of each (27 triples).
GRID_KM = (50.0, 100.0, 200.0)
GRID_DAYS = (2.0, 5.0, 10.0)
GRID_HOURS = (1.0, 2.5, 5.0)


def bandwidth_grid_search(temp: DataFrame, stations: DataFrame, first=dt.date(2013, 1, 24), last=dt.date(2013, 1, 30),
                          grid_km=GRID_KM, grid_days=GRID_DAYS, grid_hours=GRID_HOURS) -> DataFrame:
    """Mean absolute error of both forecasts for every bandwidth triple over
    the test days, each test reading forecast from the history before its day."""
    first, last = _as_date(first), _as_date(last)
    rows, located = _test_points(temp, stations, first, last)
    # Readings are grouped by value, so a repeated reading is one row with a weight.
    tests = rows.groupBy("station", "obs_date", "obs_hour", "value").agg(F.count(F.lit(1)).alias("k"))
    places = located.select(F.struct("station", "obs_date").alias("place"), "lat", "lon", F.col("obs_date").alias("target_date"))
    days = [first + dt.timedelta(k) for k in range((last - first).days + 1)]
    dates = temp.sparkSession.range(1).select(F.explode(F.array(*[F.lit(d) for d in days])).alias("target_date"))
    sums = grid_sums(running_history(temp, last), station_positions(stations), places, dates, grid_km, grid_days)
    preds = hour_predictions(sums.withColumn("place", F.struct("place.*", "h_km", "h_days")),
                             [(h, c) for h in range(24) for c in grid_hours])
    preds = preds.select("place.*", "target_hour", "h_hours", "pred_sum", "pred_product")
    scored = tests.join(preds.withColumnRenamed("target_hour", "obs_hour"), ["station", "obs_date", "obs_hour"])
    err_p = F.abs(F.col("pred_product") - F.col("value"))
    return (scored.groupBy("h_km", "h_days", "h_hours")
            .agg(F.sum("k").alias("n_test"),
                 (F.sum(F.col("k") * F.abs(F.col("pred_sum") - F.col("value"))) / F.sum("k")).alias("mae_sum"),
                 F.try_divide(F.sum(F.when(err_p.isNotNull(), F.col("k") * err_p)),
                              F.sum(F.when(err_p.isNotNull(), F.col("k")))).alias("mae_product")))


def forecast_history_weights(temp: DataFrame, stations: DataFrame, lat: float = DEFAULT_PLACE[0],
                             lon: float = DEFAULT_PLACE[1], date=DEFAULT_DATE, h_km: float = 100.0,
                             h_days: float = 5.0) -> DataFrame:
    """Every history reading with its distance and season gaps and weights."""
    date = _as_date(date)
    hist = temp.where(usable("value") & (F.col("obs_date") < F.lit(date)))
    located = require_positions(hist, station_positions(stations), "history reading")
    d = haversine_km("lat", "lon", F.lit(float(lat)), F.lit(float(lon)))
    gap = season_gap(F.col("obs_date"), F.lit(date)).cast("int")
    return (located.select("station", "obs_date", obs_hour().alias("obs_hour"), "value",
                           d.alias("distance_km"), gap.alias("season_gap"))
            .withColumn("distance_weight", gaussian(F.col("distance_km"), float(h_km)))
            .withColumn("season_weight", gaussian(F.col("season_gap").cast("double"), float(h_days))))


def _kernel_forecast_sql(distance: str, season: str) -> str:
    return f"""
WITH p AS (SELECT DISTINCT station, lat, lon FROM stations),
     h AS (SELECT t.station, t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INT) AS hr, t.value, p.lat, p.lon
           FROM temperature_readings t JOIN p ON t.station = p.station
           WHERE t.value IS NOT NULL AND NOT isnan(t.value) AND t.obs_date < DATE '2013-01-24'),
     g AS (SELECT *, {distance} AS dist, {season} AS sgap FROM h),
     w AS (SELECT *, exp(-pow(dist / 100.0, 2)) AS kd, exp(-pow(sgap / 5.0, 2)) AS ks FROM g),
     th AS (SELECT unnest([24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]) AS target_hour),
     x AS (SELECT th.target_hour, w.value, kd, ks,
                  exp(-pow(least(abs(th.target_hour - hr), 24 - abs(th.target_hour - hr)) / 2.5, 2)) AS kh
           FROM w, th)
SELECT CAST(target_hour AS INT) AS target_hour, sum((kd + ks + kh) * value) / sum(kd + ks + kh) AS pred_sum,
       CASE WHEN sum(kd * ks * kh) = 0 THEN NULL ELSE sum(kd * ks * kh * value) / sum(kd * ks * kh) END AS pred_product
FROM x GROUP BY target_hour ORDER BY target_hour DESC
"""


_TRUE_DISTANCE = ("2 * 6367 * asin(sqrt(pow(sin(radians(58.4274 - lat) / 2), 2)"
                  " + cos(radians(lat)) * cos(radians(58.4274)) * pow(sin(radians(14.826 - lon) / 2), 2)))")
_SWAPPED_DISTANCE = ("2 * 6367 * asin(sqrt(pow(sin(radians(14.826 - lon) / 2), 2)"
                     " + cos(radians(lon)) * cos(radians(14.826)) * pow(sin(radians(58.4274 - lat) / 2), 2)))")
_CALENDAR_GAP = ("least(abs(dayofyear(obs_date) - dayofyear(DATE '2013-01-24')),"
                 " 365 - abs(dayofyear(obs_date) - dayofyear(DATE '2013-01-24')))")
_ELAPSED_GAP = ("CASE WHEN (DATE '2013-01-24' - obs_date) % 365 <= 183 THEN (DATE '2013-01-24' - obs_date) % 365"
                " ELSE 366 - (DATE '2013-01-24' - obs_date) % 365 END")

# The forecast written reading by reading: every (reading, target hour) pair.
KERNEL_FORECAST_SQL = _kernel_forecast_sql(_TRUE_DISTANCE, _CALENDAR_GAP)
KERNEL_FORECAST_AS_WRITTEN_SQL = _kernel_forecast_sql(_SWAPPED_DISTANCE, _ELAPSED_GAP)


def _pairwise_forecast_sql(targets: str, keys: str) -> str:
    """Forecasts written pair by pair: every target row of ``targets`` (with
    columns ``keys``, qlat, qlon, qdate, target_hour) against every reading
    dated before its date, with the default bandwidths."""
    return f"""
WITH p AS (SELECT DISTINCT station, lat, lon FROM stations),
     h AS (SELECT t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INT) AS hr, t.value, p.lat AS slat, p.lon AS slon
           FROM temperature_readings t JOIN p ON t.station = p.station WHERE t.value IS NOT NULL AND NOT isnan(t.value)),
     q AS ({targets}),
     x AS (SELECT q.*, h.value,
                  exp(-pow(2 * 6367 * asin(sqrt(pow(sin(radians(slat - qlat) / 2), 2)
                      + cos(radians(qlat)) * cos(radians(slat)) * pow(sin(radians(slon - qlon) / 2), 2))) / 100.0, 2)) AS kd,
                  exp(-pow(least(abs(dayofyear(obs_date) - dayofyear(qdate)),
                      365 - abs(dayofyear(obs_date) - dayofyear(qdate))) / 5.0, 2)) AS ks,
                  exp(-pow(least(abs(target_hour - hr), 24 - abs(target_hour - hr)) / 2.5, 2)) AS kh
           FROM q JOIN h ON h.obs_date < q.qdate)
SELECT {keys}, CAST(target_hour AS INT) AS target_hour, sum((kd + ks + kh) * value) / sum(kd + ks + kh) AS pred_sum,
       CASE WHEN sum(kd * ks * kh) = 0 THEN NULL ELSE sum(kd * ks * kh * value) / sum(kd * ks * kh) END AS pred_product
FROM x GROUP BY ALL
"""


KERNEL_FORECAST_BATCH_SQL = _pairwise_forecast_sql(
    "SELECT DISTINCT request_id, lat AS qlat, lon AS qlon, target_date AS qdate, "
    "unnest(coalesce(hours, [24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4])) AS target_hour FROM forecast_requests",
    "request_id")

KERNEL_FORECAST_DAYS_SQL = _pairwise_forecast_sql(
    "SELECT 58.4274 AS qlat, 14.826 AS qlon, CAST(d AS DATE) AS qdate, target_hour "
    "FROM generate_series(DATE '2013-01-01', DATE '2013-01-31', INTERVAL 1 DAY) g(d), "
    "unnest([24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]) u(target_hour)",
    "qdate AS target_date")

FORECAST_REQUEST_STATUS_SQL = """
WITH r AS (SELECT request_id, count(*) AS n_deliveries, any_value(target_date) AS target_date,
                  len(list_distinct(coalesce(any_value(hours), [24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]))) AS asked
           FROM forecast_request_inbox GROUP BY request_id),
     h AS (SELECT min(obs_date) AS first_day FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)),
     s AS (SELECT r.*, asked = 0 AS no_hours, coalesce(first_day >= target_date, true) AS no_history FROM r, h)
SELECT request_id, n_deliveries, NOT (no_hours OR no_history) AS answered, no_hours, no_history,
       CAST(CASE WHEN no_hours OR no_history THEN 0 ELSE asked END AS BIGINT) AS n_answers
FROM s
"""

KERNEL_FORECAST_MAP_SQL = """
SELECT qlat AS lat, qlon AS lon, pred_sum, pred_product FROM (""" + _pairwise_forecast_sql(
    "SELECT 55.0 + 0.5 * i AS qlat, 11.0 + 0.5 * j AS qlon, DATE '2013-01-24' AS qdate, 12 AS target_hour "
    "FROM range(29) a(i), range(27) b(j)",
    "qlat, qlon") + ")"

KERNEL_FORECAST_BACKTEST_SQL = """
WITH tr AS (SELECT t.station, t.obs_time, t.value, CAST(substr(t.obs_time, 1, 2) AS INT) AS hr
            FROM temperature_readings t WHERE t.value IS NOT NULL AND NOT isnan(t.value) AND t.obs_date = DATE '2013-01-24'),
     f AS (""" + _pairwise_forecast_sql(
    "SELECT DISTINCT tr.station, s.lat AS qlat, s.lon AS qlon, DATE '2013-01-24' AS qdate, "
    "CAST(substr(tr.obs_time, 1, 2) AS INT) AS target_hour FROM temperature_readings tr "
    "JOIN (SELECT DISTINCT station, lat, lon FROM stations) s ON tr.station = s.station "
    "WHERE tr.value IS NOT NULL AND NOT isnan(tr.value) AND tr.obs_date = DATE '2013-01-24'",
    "station") + """)
SELECT tr.station, tr.obs_time, tr.value, f.pred_sum, f.pred_product, f.pred_sum - tr.value AS err_sum,
       f.pred_product - tr.value AS err_product
FROM tr JOIN f ON tr.station = f.station AND tr.hr = f.target_hour
"""

FORECAST_HISTORY_WEIGHTS_SQL = """
WITH p AS (SELECT DISTINCT station, lat, lon FROM stations),
     h AS (SELECT t.station, t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INT) AS obs_hour, t.value,
                  2 * 6367 * asin(sqrt(pow(sin(radians(58.4274 - p.lat) / 2), 2)
                  + cos(radians(p.lat)) * cos(radians(58.4274)) * pow(sin(radians(14.826 - p.lon) / 2), 2))) AS distance_km,
                  CAST(least(abs(dayofyear(t.obs_date) - dayofyear(DATE '2013-01-24')),
                       365 - abs(dayofyear(t.obs_date) - dayofyear(DATE '2013-01-24'))) AS INT) AS season_gap
           FROM temperature_readings t JOIN p ON t.station = p.station
           WHERE t.value IS NOT NULL AND NOT isnan(t.value) AND t.obs_date < DATE '2013-01-24')
SELECT *, exp(-pow(distance_km / 100.0, 2)) AS distance_weight, exp(-pow(season_gap / 5.0, 2)) AS season_weight FROM h
"""

BANDWIDTH_GRID_SEARCH_SQL = """
WITH p AS (SELECT DISTINCT station, lat, lon FROM stations),
     h AS (SELECT t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INT) AS hr, t.value, p.lat AS slat, p.lon AS slon
           FROM temperature_readings t JOIN p ON t.station = p.station WHERE t.value IS NOT NULL AND NOT isnan(t.value)),
     tr AS (SELECT t.station, t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INT) AS hr, t.value, p.lat AS qlat, p.lon AS qlon
            FROM temperature_readings t JOIN p ON t.station = p.station
            WHERE t.value IS NOT NULL AND NOT isnan(t.value) AND t.obs_date BETWEEN DATE '2013-01-24' AND DATE '2013-01-30'),
     q AS (SELECT DISTINCT station, obs_date, hr, qlat, qlon FROM tr),
     g AS (SELECT a AS h_km, b AS h_days, c AS h_hours FROM unnest([50.0, 100.0, 200.0]) x(a),
           unnest([2.0, 5.0, 10.0]) y(b), unnest([1.0, 2.5, 5.0]) z(c)),
     x AS (SELECT q.station, q.obs_date, q.hr, g.h_km, g.h_days, g.h_hours, h.value,
                  exp(-pow(2 * 6367 * asin(sqrt(pow(sin(radians(slat - qlat) / 2), 2)
                      + cos(radians(qlat)) * cos(radians(slat)) * pow(sin(radians(slon - qlon) / 2), 2))) / g.h_km, 2)) AS kd,
                  exp(-pow(least(abs(dayofyear(h.obs_date) - dayofyear(q.obs_date)),
                      365 - abs(dayofyear(h.obs_date) - dayofyear(q.obs_date))) / g.h_days, 2)) AS ks,
                  exp(-pow(least(abs(q.hr - h.hr), 24 - abs(q.hr - h.hr)) / g.h_hours, 2)) AS kh
           FROM q JOIN h ON h.obs_date < q.obs_date, g),
     f AS (SELECT station, obs_date, hr, h_km, h_days, h_hours,
                  sum((kd + ks + kh) * value) / sum(kd + ks + kh) AS pred_sum,
                  CASE WHEN sum(kd * ks * kh) = 0 THEN NULL ELSE sum(kd * ks * kh * value) / sum(kd * ks * kh) END AS pred_product
           FROM x GROUP BY ALL)
SELECT h_km, h_days, h_hours, count(*) AS n_test, avg(abs(pred_sum - tr.value)) AS mae_sum,
       avg(abs(pred_product - tr.value)) AS mae_product
FROM tr JOIN f USING (station, obs_date, hr) GROUP BY 1, 2, 3
"""
