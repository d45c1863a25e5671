"""The kernel forecast on hand-sized histories, its gaps and kernels, and its
failure rules. All readings and stations are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import readings, stations
from stationframe.functions.geo import gaussian, haversine_km, hour_gap, season_gap
from stationframe.plans import forecast
from stationframe.sources.tables import FORECAST_REQUESTS_SCHEMA

TARGET = (58.4274, 14.826)


@pytest.fixture(scope="module")
def registry(spark):
    return stations(spark, [("1", TARGET[0], TARGET[1])])


@pytest.fixture(scope="module")
def history(spark):
    return readings(spark, """
1;2013-01-23;12:00:00;0.0
1;2013-01-23;00:00:00;10.0
1;2013-01-24;00:00:00;99.0
""")


@pytest.mark.parametrize("mode", ["default", "as_written"])
def test_three_readings(history, registry, mode):
    fn = forecast.kernel_forecast if mode == "default" else forecast.kernel_forecast_as_written
    got = {r.target_hour: (r.pred_sum, r.pred_product) for r in fn(history, registry).collect()}
    assert set(got) == {24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4}
    for h in (6, 18):
        assert got[h][0] == pytest.approx(5.0) and got[h][1] == pytest.approx(5.0)
    assert got[12][0] == pytest.approx(3.984066, abs=1e-6) and got[12][1] == pytest.approx(0.0, abs=1e-6)
    assert got[24][0] == pytest.approx(6.015934, abs=1e-6) and got[24][1] == pytest.approx(10.0)


def test_season_gaps(spark):
    cases = [("2013-01-23", 1, 1), ("2012-07-25", 183, 182), ("2012-07-24", 182, 182), ("2012-01-26", 2, 2),
             ("2012-01-25", 0, 1), ("2012-01-24", 1, 0), ("1950-01-24", 16, 0)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, _, _ in cases], "obs_date date")
    target = F.lit(dt.date(2013, 1, 24))
    got = df.select(season_gap(F.col("obs_date"), target, "elapsed").alias("e"),
                    season_gap(F.col("obs_date"), target, "calendar").alias("c")).collect()
    assert [(r.e, r.c) for r in got] == [(e, c) for _, e, c in cases]


def test_hour_gap_distance_and_weights(spark):
    df = spark.createDataFrame([(24, 0), (24, 1), (4, 23), (12, 0)], "t int, h int")
    assert [r[0] for r in df.select(hour_gap("t", "h")).collect()] == [0, 1, 5, 12]
    one = spark.range(1)
    row = one.select(haversine_km(F.lit(TARGET[0]), F.lit(TARGET[1]), F.lit(TARGET[0]), F.lit(15.826)).alias("d"),
                     haversine_km(F.lit(TARGET[0]), F.lit(TARGET[1]), F.lit(TARGET[0]), F.lit(15.826),
                                  swap_axes=True).alias("s"),
                     gaussian(F.lit(0.0), 5.0).alias("w0"), gaussian(F.lit(5.0), 5.0).alias("w1")).first()
    assert row.d == pytest.approx(58.18, abs=0.01) and row.s == pytest.approx(111.13, abs=0.01)
    assert row.w0 == 1.0 and row.w1 == pytest.approx(0.367879, abs=1e-6)


def test_no_history_gives_no_rows(spark, registry):
    df = readings(spark, "1;2013-01-24;00:00:00;5.0")
    assert forecast.kernel_forecast(df, registry).count() == 0


def test_product_weight_underflow_gives_null(spark, registry):
    df = readings(spark, "1;2012-07-25;12:00:00;7.0")
    rows = forecast.kernel_forecast(df, registry).collect()
    assert len(rows) == 11
    assert all(r.pred_sum == pytest.approx(7.0) and r.pred_product is None for r in rows)


def test_unknown_station_fails(spark, registry):
    df = readings(spark, "2;2013-01-20;00:00:00;5.0")
    with pytest.raises(PySparkException):
        forecast.kernel_forecast(df, registry).collect()


def test_conflicting_positions_fail(spark, history):
    reg = stations(spark, [("1", TARGET[0], TARGET[1]), ("1", TARGET[0] + 1, TARGET[1])])
    with pytest.raises(PySparkException):
        forecast.kernel_forecast(history, reg).collect()


def test_identical_registry_repeats_collapse(spark, history):
    reg = stations(spark, [("1", TARGET[0], TARGET[1]), ("1", TARGET[0], TARGET[1])])
    assert forecast.kernel_forecast(history, reg).count() == 11


def test_batch_hours_rules(spark, history, registry):
    requests = spark.createDataFrame(
        [(1, TARGET[0], TARGET[1], dt.date(2013, 1, 24), None, dt.datetime(2013, 1, 1)),
         (2, TARGET[0], TARGET[1], dt.date(2013, 1, 24), [6, 6, 12], dt.datetime(2013, 1, 1)),
         (3, TARGET[0], TARGET[1], dt.date(2013, 1, 24), [], dt.datetime(2013, 1, 1)),
         (4, TARGET[0], TARGET[1], dt.date(1990, 1, 1), [6], dt.datetime(2013, 1, 1))],
        "request_id long, lat double, lon double, target_date date, hours array<int>, requested_at timestamp_ntz")
    rows = forecast.kernel_forecast_batch(history, registry, requests).collect()
    per = {}
    for r in rows:
        per.setdefault(r.request_id, []).append(r.target_hour)
    assert sorted(per[1]) == [4, 6, 8, 10, 12, 14, 16, 18, 20, 22, 24]
    assert sorted(per[2]) == [6, 12]
    assert 3 not in per and 4 not in per


def test_forecast_days_equal_single_runs(spark, history, registry):
    days = forecast.kernel_forecast_days(history, registry, dt.date(2013, 1, 24), dt.date(2013, 1, 25)).collect()
    for day in (dt.date(2013, 1, 24), dt.date(2013, 1, 25)):
        single = {r.target_hour: r.pred_sum for r in forecast.kernel_forecast(history, registry, date=day).collect()}
        multi = {r.target_hour: r.pred_sum for r in days if r.target_date == day}
        assert multi.keys() == single.keys()
        for h in single:
            assert multi[h] == pytest.approx(single[h], rel=1e-12)


def test_forecast_within_history_range(spark, data_dir):
    import os
    from stationframe import jobs
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.kernel_forecast(spark, folder).collect()
    hist = jobs.forecast_history_weights(spark, folder).agg(F.min("value"), F.max("value")).first()
    for r in rows:
        assert hist[0] <= r.pred_sum <= hist[1]


def test_running_sums_equal_direct_pairing(spark, data_dir):
    import os

    from stationframe.operators.kernel import direct_sums, history_readings, running_history, running_sums
    from stationframe.sources.tables import read_table
    temp = read_table(spark, os.path.join(data_dir, "odd"), "temperature_readings")
    days = ["1946-01-02", "1950-06-01", "1960-02-29", "1983-09-13", "1996-01-01", "2000-12-31",
            "2013-01-24", "2013-03-01", "2016-12-31", "2017-06-01"]
    dates = spark.createDataFrame([(dt.date.fromisoformat(d), h) for d in days for h in (2.0, 5.0)],
                                  "target_date date, h_days double")
    keys = ["target_date", "h_days", "station", "obs_hour"]
    a = {tuple(r[k] for k in keys): r for r in running_sums(running_history(temp), dates).collect()}
    b = {tuple(r[k] for k in keys): r for r in direct_sums(history_readings(temp), dates).collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        for c in ("V", "N", "Gv", "Gn"):
            assert a[k][c] == pytest.approx(b[k][c], rel=1e-9, abs=1e-9), (k, c)


def test_kept_history_is_not_dealt_again(spark):
    from stationframe.operators.kernel import cached_history, running_history, running_sums
    from test_plans import plan_text
    temp = readings(spark, """1;2010-01-01;06:00:00;1
        1;2010-01-01;06:00:00;1
        1;2011-01-01;06:30:00;4
        1;2012-01-01;06:00:00;
        2;2011-12-31;23:00:00;NaN
        2;2011-12-31;23:00:00;-3""")
    temp = temp.unionByName(temp.withColumn("station", F.lit(None).cast("string")))
    dates = spark.createDataFrame([(dt.date(2012, 1, 1), 5.0), (dt.date(2011, 1, 1), 5.0)], "target_date date, h_days double")
    tables = spark.catalog.listTables()
    for some in (temp, temp.limit(0)):
        fresh = running_history(some)
        kept = cached_history(fresh)
        sums = running_sums(kept, dates)
        assert "hashpartitioning(station" not in plan_text(sums)
        assert sorted(map(str, sums.collect())) == sorted(map(str, running_sums(fresh, dates).collect()))
    assert spark.catalog.listTables() == tables


def test_sampled_history(history, registry):
    full = {r.target_hour: r.pred_sum for r in forecast.kernel_forecast(history, registry).collect()}
    same = {r.target_hour: r.pred_sum for r in forecast.kernel_forecast(history, registry, fraction=1.0).collect()}
    assert full == same
    with pytest.raises(ValueError):
        forecast.kernel_forecast(history, registry, fraction=0.0)


def test_weighted_means(spark):
    from stationframe.operators.aggregates import weighted_means
    df = spark.createDataFrame([("a", 1.0, 1.0, 0.0), ("a", 3.0, 3.0, 0.0), ("b", 2.0, 0.0, 0.0)],
                               "k string, v double, w1 double, w2 double")
    got = {r.k: (r.mean_w1, r.mean_w2) for r in weighted_means(df, ["k"], "v", ["w1", "w2"]).collect()}
    assert got["a"] == (2.5, None) and got["b"] == (None, None)


def test_unregistered_stations_can_be_dropped(spark, registry):
    from stationframe.operators.registry import require_positions, station_positions
    df = readings(spark, "1;2013-01-20;00:00:00;5.0\n2;2013-01-20;00:00:00;6.0")
    kept = require_positions(df, station_positions(registry), on_missing="drop").collect()
    assert [(r.station, r.lat, r.lon) for r in kept] == [("1", TARGET[0], TARGET[1])]
    with pytest.raises(ValueError):
        require_positions(df, station_positions(registry), on_missing="ignore")


def test_map_grid_points(spark, history, registry):
    rows = forecast.kernel_forecast_map(history, registry).collect()
    points = {(r.lat, r.lon) for r in rows}
    assert len(rows) == len(points) == 29 * 27
    assert points == {(55.0 + 0.5 * i, 11.0 + 0.5 * j) for i in range(29) for j in range(27)}


def test_requests_with_missing_or_surplus_answers(spark):
    temp = readings(spark, "1;2000-01-02;06:00:00;1.0\n1;2000-01-01;06:00:00;")
    at = dt.datetime(2016, 1, 1)
    inbox = [(1, dt.date(2000, 1, 3), [0, 24, 24, None]), (1, dt.date(2000, 1, 3), [0, 24, 24, None]), (2, dt.date(2000, 1, 2), None),
             (3, dt.date(2000, 1, 3), []), (4, dt.date(2000, 1, 3), None), (5, dt.date(1999, 1, 1), [None])]
    status = forecast.forecast_request_status(temp, spark.createDataFrame(
        [(k, 59.0, 18.0, day, hours, at) for k, day, hours in inbox], FORECAST_REQUESTS_SCHEMA))
    assert {tuple(r) for r in status.collect()} == {
        (1, 2, True, False, False, 2), (2, 1, False, False, True, 0), (3, 1, False, True, False, 0),
        (4, 1, True, False, False, 11), (5, 1, False, True, True, 0)}
    answers = spark.createDataFrame([(1, 0), (1, 24), (2, 4), (9, 4)], "request_id long, target_hour int")
    assert {tuple(r) for r in forecast.requests_to_check(status, answers).collect()} == {(2, 0, 1), (4, 11, 0), (9, 0, 1)}
