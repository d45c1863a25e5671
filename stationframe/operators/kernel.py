"""Nadaraya-Watson kernel regression of temperature over distance, season and
hour of day, for any number of places, dates and hours in one Spark job.

For a target place q, date D and hour t, each history reading r (usable value,
dated before D) has three Gaussian weights: kd(q, station), ks(D, obs_date)
and kh(t, obs_hour). With w_sum = kd + ks + kh and w_prod = kd * ks * kh the
forecasts are sum(w * value) / sum(w).

Pairing every target with every reading would cost targets x readings. The
weights factor instead, so the sums are built in exact reductions:

1. per target date (and season bandwidth): readings dated before it -> per
   (station, obs_hour) the plain sums V, N and the season-weighted sums
   Gv = sum(ks * value), Gn = sum(ks). Each task sends on at most 24 rows per
   station and date.
2. per date and hour: these sums over all stations (Vh, Nh, Gvh, Gnh).
3. per place: kd(place, station), computed once per pair, weighs the
   station's hours, leaving one row per (place, obs_hour).
4. per target hour: kh(t, obs_hour) is applied and summed over hours:
   sum(w_sum * v) = sum_h [sum_s kd * V + kh * V_h + Gv_h], and
   sum(w_prod * v) = sum_h kh * sum_s kd * Gv.

Step 1 pairs each reading with the dates after it, which suits a single date
named by a parameter. Jobs with several dates read the same sums from running
totals over the years instead, where a date takes one row per day of the year.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.functions.columns import obs_hour, usable
from stationframe.functions.geo import gaussian, haversine_km, hour_gap, season_gap
from stationframe.operators.filters import history_before
from stationframe.operators.registry import require_positions, station_positions
from stationframe.session import run_dir

# Target hours of a forecast when a request does not name any: 24, 22, ..., 4.
DEFAULT_HOURS = (24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4)

# Stations meet the places of a date in so many slices, so that a single date's
# pairs spread over the cluster. The first bits of a station's hash name its slice.
SLICE_BITS = 5

# The history is dealt to so many tasks by station and hour. Each holds the sums of its stations for all target dates.
HISTORY_TASKS = 256


def history_readings(temp: DataFrame, before=None) -> DataFrame:
    """(station, obs_date, obs_hour, value) of usable readings, optionally only
    those dated strictly before ``before`` (a literal date reaches the scan)."""
    df = temp.where(usable("value"))
    if before is not None:
        df = history_before(df, before)
    return (df.select("station", "obs_date", obs_hour().alias("obs_hour"), "value")
            .where(F.col("obs_hour").isNotNull()))


def _season_sums(df: DataFrame, n: str, v: str, season: str) -> DataFrame:
    ks = gaussian(season_gap(F.col("obs_date"), F.col("target_date"), season).cast("double"), F.col("h_days"))
    return (df.withColumn("ks", ks)
            .groupBy("target_date", "h_days", "station", "obs_hour")
            .agg(F.sum(v).alias("V"), F.sum(n).cast("double").alias("N"),
                 F.sum(F.col("ks") * F.col(v)).alias("Gv"),
                 F.sum(F.col("ks") * F.col(n)).alias("Gn")))


def direct_sums(readings: DataFrame, dates: DataFrame, season: str = "calendar") -> DataFrame:
    """Per (target_date, h_days, station, obs_hour): V, N, Gv and Gn over the
    readings before the date. ``dates`` holds distinct (target_date, h_days);
    no more than the calendar has, so it is broadcast."""
    pairs = readings.join(F.broadcast(dates), F.col("obs_date") < F.col("target_date"))
    return _season_sums(pairs.withColumn("n", F.lit(1)), "n", "value", season)


def dealt_history(history: DataFrame) -> DataFrame:
    """The history with all rows of a station's hour in one task, so that its sums need no further shuffle."""
    return history.repartition(HISTORY_TASKS, "station", "obs_hour")


def running_history(temp: DataFrame, before=None) -> DataFrame:
    """The history per (station, obs_date, obs_hour) with count and value sum, and
    the running totals of the same day of year up to then: ``cum_n``, ``cum_v``
    and the next year that has this day (``next_y``). ``before`` may leave out later readings.

    Readings are summed where they lie, so a station that reports every second sends on one row an hour."""
    w = Window.partitionBy("station", "obs_hour", "doy").orderBy("obs_date")
    hourly = (history_readings(temp, before).groupBy("station", "obs_hour", "obs_date")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum_value")))
    return (dealt_history(hourly).withColumn("doy", F.dayofyear("obs_date"))
            .select("station", "obs_date", "obs_hour", "n", "sum_value", F.sum("n").over(w).alias("cum_n"),
                    F.sum("sum_value").over(w).alias("cum_v"), F.lead(F.year("obs_date")).over(w).alias("next_y")))


def cached_history(history: DataFrame) -> DataFrame:
    """The history written once to the shared folder, for several forecasts over
    it; it takes no executor memory and survives lost executors.

    It is written in buckets of station and hour, so that no forecast has to deal it again. Spark learns of
    buckets only from its catalog, which needs the name of the table no longer than until it is opened."""
    spark, name = history.sparkSession, f"history_{uuid.uuid4().hex}"
    (history.write.format("parquet").bucketBy(HISTORY_TASKS, "station", "obs_hour")
     .option("path", f"{run_dir(spark, 'history')}/table").saveAsTable(name))
    kept = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return kept


def _running_rows(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Count ``n`` and ``sum_value`` that each target date takes from the rows of :func:`running_history`.

    The season weight depends only on the day of year. So a target date in year Y
    takes, for each day of year, the running totals of the last year before Y, and
    from Y itself the days before the date. A row of the history serves its
    own year and those up to the next one that has its day.
    """
    dated = dates.withColumn("ty", F.year("target_date"))
    years = F.broadcast(dated.select("ty").distinct())
    y = F.year("obs_date")
    met = (history.join(years, (F.col("ty") >= y) & (F.col("next_y").isNull() | (F.col("ty") <= F.col("next_y"))))
           .join(F.broadcast(dated), "ty").where((F.col("ty") > y) | (F.col("obs_date") < F.col("target_date"))))
    earlier = F.col("ty") > y
    return (met.withColumn("n", F.when(earlier, F.col("cum_n")).otherwise(F.col("n")))
            .withColumn("sum_value", F.when(earlier, F.col("cum_v")).otherwise(F.col("sum_value"))))


def running_sums(history: DataFrame, dates: DataFrame) -> DataFrame:
    """The sums of :func:`direct_sums` in calendar mode from :func:`running_history`."""
    return _season_sums(_running_rows(history, dates), "n", "sum_value", "calendar")


def place_sums(sums: DataFrame, positions: DataFrame, places: DataFrame, swap_axes: bool = False) -> DataFrame:
    """Per (place, obs_hour): the distance-weighted and plain sums over stations.

    ``places`` has place, lat, lon, target_date, h_km and h_days. Stations of the
    history must be registered with one position, or the job fails.
    """
    date = ["target_date", "h_days"]
    hours = F.collect_list(F.struct("obs_hour", "V", "N", "Gv", "Gn"))  # at most 24
    located = (require_positions(sums.groupBy(*date, "station").agg(hours.alias("hours")), positions, "history reading")
               .withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})
               .withColumn("slice", F.shiftrightunsigned(F.hash("station"), 32 - SLICE_BITS)))
    sliced = places.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(2**SLICE_BITS - 1))))
    kd = gaussian(haversine_km("lat", "lon", "s_lat", "s_lon", swap_axes=swap_axes), F.col("h_km"))
    near = (located.join(sliced, [*date, "slice"]).select("place", *date, "hours", kd.alias("kd"))
            .select("place", *date, "kd", F.inline("hours"))
            .groupBy("place", *date, "obs_hour")
            .agg(*(F.sum(F.col("kd") * F.col(c)).alias(name) for c, name in (("V", "A"), ("N", "B"), ("Gv", "Pv"), ("Gn", "Pn")))))
    plain = sums.groupBy(*date, "obs_hour").agg(*(F.sum(c).alias(f"{c}h") for c in ("V", "N", "Gv", "Gn")))
    return near.join(F.broadcast(plain), [*date, "obs_hour"])  # 24 rows a date


def place_sums_in_tasks(sums: DataFrame, positions: DataFrame, places: DataFrame, swap_axes: bool = False) -> DataFrame:
    """The sums of :func:`place_sums` for many dates with few places each.

    Sums of every station and date outgrow the history, so they never move: the
    registry and the places come to them, and a task sends on 24 rows a place."""
    date = ["target_date", "h_days"]
    located = require_positions(sums, F.broadcast(positions), "history reading").withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})
    kd = gaussian(haversine_km("lat", "lon", "s_lat", "s_lon", swap_axes=swap_axes), F.col("h_km"))
    return (located.join(F.broadcast(places), date).withColumn("kd", kd)
            .groupBy("place", *date, "obs_hour")
            .agg(*(F.sum(F.col("kd") * F.col(c)).alias(name) for c, name in (("V", "A"), ("N", "B"), ("Gv", "Pv"), ("Gn", "Pn"))),
                 *(F.sum(c).alias(f"{c}h") for c in ("V", "N", "Gv", "Gn"))))


def grid_sums(history: DataFrame, positions: DataFrame, places: DataFrame, dates: DataFrame,
              grid_km: Sequence[float], grid_days: Sequence[float]) -> DataFrame:
    """The sums of :func:`place_sums` for every pair of bandwidths at each of ``places``
    (place, lat, lon, target_date), with ``h_km`` and ``h_days``. ``dates`` holds the target dates.

    A place meets each station once: the bandwidths are columns, not rows, of that pair."""
    km, days = range(len(grid_km)), range(len(grid_days))
    gap = season_gap(F.col("obs_date"), F.col("target_date")).cast("double")
    rows = _running_rows(history, dates).withColumns({f"ks{j}": gaussian(gap, float(grid_days[j])) for j in days})
    plain = ["V", "N", *(f"G{c}{j}" for j in days for c in "vn")]
    sums = rows.groupBy("target_date", "station", "obs_hour").agg(
        F.sum("sum_value").alias("V"), F.sum("n").cast("double").alias("N"),
        *(F.sum(F.col(f"ks{j}") * F.col(of)).alias(f"G{c}{j}") for j in days for c, of in (("v", "sum_value"), ("n", "n"))))
    by_station = sums.groupBy("target_date", "station").agg(F.collect_list(F.struct("obs_hour", *plain)).alias("hours"))  # at most 24
    located = (require_positions(by_station, positions, "history reading")
               .select("target_date", "hours", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
                       F.shiftrightunsigned(F.hash("station"), 32 - SLICE_BITS).alias("slice")))
    sliced = places.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(2**SLICE_BITS - 1))))
    near = (located.join(sliced, ["target_date", "slice"]).withColumn("distance", haversine_km("lat", "lon", "s_lat", "s_lon"))
            .select("place", "target_date", "hours", *(gaussian(F.col("distance"), float(grid_km[i])).alias(f"kd{i}") for i in km))
            .select("place", "target_date", *(f"kd{i}" for i in km), F.inline("hours"))
            .groupBy("place", "target_date", "obs_hour")
            .agg(*(F.sum(F.col(f"kd{i}") * F.col(c)).alias(f"{c}_{i}") for i in km for c in plain)))
    whole = by_station.select("target_date", F.inline("hours")).groupBy("target_date", "obs_hour").agg(*(F.sum(c).alias(c) for c in plain))
    pairs = F.array(*(F.struct(F.lit(float(grid_km[i])).alias("h_km"), F.lit(float(grid_days[j])).alias("h_days"),
                               *(F.col(c).alias(name) for c, name in (
                                   (f"V_{i}", "A"), (f"N_{i}", "B"), (f"Gv{j}_{i}", "Pv"), (f"Gn{j}_{i}", "Pn"),
                                   ("V", "Vh"), ("N", "Nh"), (f"Gv{j}", "Gvh"), (f"Gn{j}", "Gnh"))))
                      for i in km for j in days))
    return near.join(F.broadcast(whole), ["target_date", "obs_hour"]).select("place", "obs_hour", F.inline(pairs))  # 24 rows a date


def hour_predictions(sums: DataFrame, targets: DataFrame | Sequence[tuple[int, float]]) -> DataFrame:
    """Per (place, target_hour, h_hours): pred_sum and pred_product, the latter
    NULL when every product weight is zero. ``targets`` has these three columns,
    or lists the (target_hour, h_hours) of every place."""
    if isinstance(targets, DataFrame):
        joined = sums.join(targets, "place")
    else:
        joined = sums.select("*", F.inline(F.array(*[F.struct(F.lit(int(hour)).alias("target_hour"), F.lit(float(h)).alias("h_hours"))
                                                     for hour, h in targets])))
    kh = gaussian(hour_gap(F.col("target_hour"), F.col("obs_hour")).cast("double"), F.col("h_hours"))
    agg = joined.withColumn("kh", kh).groupBy("place", "target_hour", "h_hours").agg(
        F.sum(F.col("A") + F.col("kh") * F.col("Vh") + F.col("Gvh")).alias("num_sum"),
        F.sum(F.col("B") + F.col("kh") * F.col("Nh") + F.col("Gnh")).alias("den_sum"),
        F.sum(F.col("kh") * F.col("Pv")).alias("num_prod"),
        F.sum(F.col("kh") * F.col("Pn")).alias("den_prod"))
    return agg.select(
        "place", F.col("target_hour").cast("int").alias("target_hour"), "h_hours",
        F.try_divide(F.col("num_sum"), F.col("den_sum")).alias("pred_sum"),
        F.when(F.col("den_prod") != 0, F.try_divide(F.col("num_prod"), F.col("den_prod"))).alias("pred_product"))


def forecast(temp: DataFrame, stations: DataFrame, places: DataFrame, targets: DataFrame | Sequence[tuple[int, float]],
             dates: DataFrame | None = None, season: str = "calendar", swap_axes: bool = False, before=None,
             history: DataFrame | None = None) -> DataFrame:
    """Kernel forecasts for ``targets`` (see :func:`hour_predictions`) at ``places``
    (place, lat, lon, target_date, h_km, h_days).

    ``dates`` may give the distinct (target_date, h_days) of the places where
    parameters name them. ``before`` may name the latest target date as a literal
    so that the history scan skips later readings. With ``history``, from
    :func:`running_history`, the sums come from its running totals; that suits
    many dates with few places each and needs the calendar season.
    """
    if dates is None:
        dates = places.select("target_date", "h_days").where(F.col("target_date").isNotNull()).distinct()
    if history is None:
        sums = place_sums(direct_sums(history_readings(temp, before), dates, season), station_positions(stations), places, swap_axes)
    else:
        sums = place_sums_in_tasks(running_sums(history, dates), station_positions(stations), places, swap_axes)
    return hour_predictions(sums, targets)
