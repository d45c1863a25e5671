"""Stored tables stay right when steps are rerun after a stop. Rows are made
up for the tests."""

import datetime as dt
import os
import tempfile

from compare import rows_match
from helpers import readings, stations
from stationframe.plans import maintenance as m
from stationframe.plans.quality import station_monthly_mean_current


def test_versions_skip_unfinished_snapshots(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    assert m.read_current(spark, table) is None
    m.write_next_version(spark.range(3), table)
    m.write_next_version(spark.range(5), table)
    os.makedirs(f"{table}/version=2")                     # a run that stopped half way
    assert m.committed_versions(spark, table) == [0, 1]
    assert m.read_current(spark, table).count() == 5


def test_merge_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "current")
    first = readings(spark, "1;2000-01-01;00:00:00;1.0\n1;2000-01-01;00:00:00;1.0", dt.datetime(2000, 1, 2))
    fix = readings(spark, "1;2000-01-01;00:00:00;2.0", dt.datetime(2000, 1, 3))
    m.merge_into_current(spark, table, first)
    a = m.merge_into_current(spark, table, fix).collect()
    b = m.merge_into_current(spark, table, fix).collect()
    assert [r.value for r in a] == [2.0] and rows_match(a, b)[0]


def test_answers_are_appended_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "answers")
    answers = spark.createDataFrame([(1, 12, 3.0, 4.0), (1, 24, 3.5, None), (2, 12, 1.0, 1.0)],
                                    "request_id long, target_hour int, pred_sum double, pred_product double")
    assert m.append_new_answers(spark, answers, table) == 3
    assert m.append_new_answers(spark, answers, table) == 0
    assert spark.read.parquet(table).count() == 3


def test_landed_files_load_once(spark):
    out = tempfile.mkdtemp(prefix="load-")
    rows = [("landing/temperature/a.csv", 1, "1;2016-01-01;00:00:00;1.0;G"),
            ("landing/temperature/a.csv", 2, "junk"),
            ("landing/precipitation/b.csv", 1, "1;2016-01-01;00:00:00;1.0")]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    assert m.load_new_files(spark, lines, "temperature", out).count() == 1
    assert m.load_new_files(spark, lines, "temperature", out).count() == 1
    more = lines.unionByName(spark.createDataFrame([("landing/temperature/c.csv", 1, "2;2016-01-02;01:00:00;2.0;G")],
                                                   "file string, line_no long, line string"))
    assert m.load_new_files(spark, more, "temperature", out).count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_station_positions_merge(spark):
    reg = stations(spark, [("1", 50.0, 10.0), ("2", 51.0, 11.0)])
    pos = spark.createDataFrame([("f1", 1, "1", 52.0, 12.0), ("f2", 1, "1", 53.0, 13.0), ("f1", 2, "3", 1.0, 2.0)],
                                "file string, line_no long, station string, lat double, lon double")
    got = {r.station: (r.lat, r.lon) for r in m.merge_station_positions(reg, pos).collect()}
    assert got == {"1": (53.0, 13.0), "2": (51.0, 11.0), "3": (1.0, 2.0)}
