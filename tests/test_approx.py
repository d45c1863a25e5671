"""Approximate aggregates stay within their stated error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from stationframe import jobs
from stationframe.operators.aggregates import usable_readings


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_stations_estimate(spark, folder):
    est = {(r.year, r.month): r.n_stations_est for r in jobs.approx_monthly_distinct_stations(spark, folder).collect()}
    temp = usable_readings(spark.read.parquet(f"{folder}/temperature_readings.parquet"))
    exact = {(r[0], r[1]): r[2] for r in temp.groupBy(F.year("obs_date"), F.month("obs_date"))
             .agg(F.count_distinct("station")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 10 else 0.1 * n)
        if n == 1:
            assert est[k] == 1


def test_station_median_rank(spark, folder):
    temp = usable_readings(spark.read.parquet(f"{folder}/temperature_readings.parquet"))
    values = {}
    for r in temp.select("station", "value").collect():
        values.setdefault(r.station, []).append(r.value)
    for r in jobs.approx_station_median_temperature(spark, folder).collect():
        v = sorted(values[r.station])
        assert r.n_readings == len(v)
        target = math.ceil(0.5 * len(v))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_est]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1


def test_precipitation_quantiles_order(spark, folder):
    for r in jobs.approx_daily_precipitation_quantiles(spark, folder).collect():
        assert r.p50 <= r.p90 <= r.p99 and r.n_days > 0


def test_sample_bounds_and_repeatability(spark, folder):
    temp = spark.read.parquet(f"{folder}/temperature_readings.parquet")
    n, f = temp.count(), 0.01
    a = jobs.sample_temperature_readings(spark, folder)
    k = a.count()
    assert abs(k - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, jobs.sample_temperature_readings(
        spark, folder).collect()), key=str)
    assert a.exceptAll(temp).count() == 0
