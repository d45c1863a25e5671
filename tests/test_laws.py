"""Laws that hold between jobs and under repartitioning."""

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from stationframe.plans import climate, regional
from stationframe.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return {n: read_table(spark, folder, n) for n in ("temperature_readings", "precipitation_readings",
                                                     "region_stations")}


def test_results_do_not_depend_on_partitioning(tables):
    temp = tables["temperature_readings"]
    for fn in (climate.station_monthly_midrange, climate.rolling_7day_mean, climate.warm_spells,
               climate.hottest_station_days):
        a = fn(temp).collect()
        b = fn(temp.repartition(13, "obs_date")).collect()
        assert rows_match(a, b)[0], fn.__name__


def test_strictly_above_never_exceeds_at_least(tables):
    temp = tables["temperature_readings"]
    above = {(r.year, r.month): r.n_stations for r in climate.monthly_stations_above(temp).collect()}
    least = {(r.year, r.month): r.n_stations for r in climate.monthly_stations_at_least(temp).collect()}
    assert all(n <= least.get(k, 0) for k, n in above.items())


def test_membership_equals_join_without_repeated_listings(tables):
    precip, regions = tables["precipitation_readings"], tables["region_stations"].distinct()
    a = regional.regional_monthly_precipitation(precip, regions).collect()
    b = regional.regional_monthly_precipitation_joined(precip, regions).collect()
    assert rows_match(a, b)[0]


def test_all_regions_agree_with_one_region(tables):
    precip, regions = tables["precipitation_readings"], tables["region_stations"]
    everything = regional.all_regions_monthly_precipitation(precip, regions).where(F.col("region") == "Ostmark")
    one = regional.regional_monthly_precipitation(precip, regions, "Ostmark")
    assert rows_match(everything.select("year", "month", "mean_total").collect(), one.collect())[0]


def test_daily_extremes_laws(tables):
    rows = climate.station_daily_extremes(tables["temperature_readings"]).collect()
    assert all(r.min_value <= r.midrange <= r.max_value and r.n_readings >= 1 for r in rows)
