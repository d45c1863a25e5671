"""Hand-sized tables that tell the look-alike analyses apart: inclusive year
bounds, ties, leading zeros, truncation, and repeated region listings.
All rows are made up for the tests."""

import pytest

from compare import rows_match
from helpers import readings, regions
from stationframe.plans import climate, regional

TEMPERATURE = """
10;1949-12-31;12:00:00;5.0;G
10;1950-01-01;06:00:00;-20.0;G
10;2000-07-01;06:00:00;10.0;G
10;2000-07-01;12:00:00;28.0;G
10;2000-07-01;18:00:00;13.0;Y
10;2000-07-02;12:00:00;11.0;G
9;2000-07-01;12:00:00;28.0;G
007;2000-07-01;12:00:00;10.0;G
20;2000-07-01;12:00:00;10.5;G
20;2014-12-31;23:00:00;-0.5;G
20;2015-01-01;00:00:00;30.0;G
"""

PRECIPITATION = """
10;2000-07-01;06:00:00;60.0
10;2000-07-01;18:00:00;60.0
9;2000-07-03;06:00:00;100.0
9;1992-12-31;06:00:00;1.0
20;2000-07-01;06:00:00;200.0
"""


@pytest.fixture(scope="module")
def temp(spark):
    return readings(spark, TEMPERATURE)


@pytest.fixture(scope="module")
def precip(spark):
    return readings(spark, PRECIPITATION)


@pytest.fixture(scope="module")
def region(spark):
    return regions(spark, [("Ostmark", "10"), ("Ostmark", "10"), ("Ostmark", "9"), ("Ostmark", "99")])


def check(df, expected):
    ok, message = rows_match(df.collect(), expected)
    assert ok, message


def test_yearly_extremes_inclusive_bounds(temp):
    check(climate.yearly_extremes(temp), [(1950, -20.0, -20.0), (2000, 28.0, 10.0), (2014, -0.5, -0.5)])


def test_yearly_max_keeps_ties(temp):
    check(climate.yearly_max_stations(temp),
          [(1950, -20.0, "10"), (2000, 28.0, "10"), (2000, 28.0, "9"), (2014, -0.5, "20")])


def test_yearly_min_is_true_minimum_with_leading_zeros(temp):
    check(climate.yearly_min_stations(temp),
          [(1950, -20.0, "10"), (2000, 10.0, "10"), (2000, 10.0, "007"), (2014, -0.5, "20")])


def test_monthly_exceedances_truncate(temp):
    check(climate.monthly_exceedances(temp), [(2000, 7, 4)])


def test_monthly_reading_counts(temp):
    check(climate.monthly_reading_counts(temp), [(2000, 7, 7, 5), (1950, 1, 1, 0), (2014, 12, 1, 0)])


def test_stations_at_least_and_above(temp):
    check(climate.monthly_stations_at_least(temp), [(2000, 7, 4)])
    check(climate.monthly_stations_above(temp), [(2000, 7, 3)])


def test_monthly_mean_against_midrange(temp):
    means = {(r.station, r.year, r.month): r.mean_value for r in climate.station_monthly_mean(temp).collect()}
    assert len(means) == 6 and means[("10", 2000, 7)] == 15.5
    mids = {(r.station, r.year, r.month): r.mean_value for r in climate.station_monthly_midrange(temp).collect()}
    assert len(mids) == 5 and mids[("10", 2000, 7)] == 15.0


def test_screening_by_reading_and_by_day(temp, precip):
    check(climate.screen_stations_by_reading(temp, precip), [("9", 28.0, 100.0), ("20", 30.0, 200.0)])
    check(climate.screen_stations_by_day(temp, precip), [("10", 28.0, 120.0)])


def test_regional_means_membership_and_join(precip, region):
    check(regional.regional_monthly_precipitation(precip, region), [(2000, 7, 110.0)])
    check(regional.regional_monthly_precipitation_joined(precip, region), [(2000, 7, 170.0)])


def test_written_orders(temp):
    from stationframe.outputs import ordered
    rows = ordered("yearly_max_stations", climate.yearly_max_stations(temp)).collect()
    assert [r.value for r in rows] == sorted([r.value for r in rows], reverse=True)
    rows = ordered("yearly_extremes", climate.yearly_extremes(temp)).collect()
    assert [(r.max_value, r.year) for r in rows] == sorted([(r.max_value, r.year) for r in rows], reverse=True)


def test_unusable_values_are_ignored(spark):
    df = readings(spark, """
5;2000-01-01;00:00:00;;G
5;2000-01-01;01:00:00;nan;G
5;2000-01-01;02:00:00;3.0;G
""")
    check(climate.station_daily_extremes(df), [("5", __import__("datetime").date(2000, 1, 1), 3.0, 3.0, 3.0, 1)])


def test_year_parameters_are_validated(temp):
    with pytest.raises(ValueError):
        climate.yearly_extremes(temp, 2014, 1950)


def test_spells_and_gaps(spark):
    import datetime as dt
    from stationframe.plans import quality
    df = readings(spark, """
1;2001-06-01;12:00:00;26.0
1;2001-06-02;12:00:00;27.0
1;2001-06-03;12:00:00;25.5
1;2001-06-04;12:00:00;25.0
1;2001-06-06;12:00:00;30.0
1;2001-06-07;12:00:00;31.0
1;2001-06-08;12:00:00;29.0
""")
    check(climate.warm_spells(df), [("1", dt.date(2001, 6, 1), dt.date(2001, 6, 3), 3, 27.0),
                                   ("1", dt.date(2001, 6, 6), dt.date(2001, 6, 8), 3, 31.0)])
    check(quality.station_reporting_gaps(df), [("1", 1, dt.date(2001, 6, 5), dt.date(2001, 6, 5))])
    rolling = {r.obs_date: (r.mean_7d, r.n_days) for r in climate.rolling_7day_mean(df).collect()}
    assert rolling[dt.date(2001, 6, 8)][1] == 6
