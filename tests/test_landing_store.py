"""Landed files are loaded once and completely, wherever a run stops."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from helpers import readings
from stationframe import upkeep
from stationframe.plans import landing_store as store

# Lines made up for the tests, some damaged on purpose.
LINES = [
    ("landing/temperature/a.csv", 1, "﻿station;date;time;value;quality"),
    ("landing/temperature/a.csv", 2, "1;2016-1-2;06:00:00;1.5;G\r"),
    ("landing/temperature/a.csv", 3, "1;2016-01-02;06:00:00;2.5;Y"),
    ("landing/temperature/b.csv", 1, "1;2016-01-02;06:00:00;3.5;G"),
    ("landing/temperature/b.csv", 2, "1;2016-02-30;06:00:00;3.5;G"),
    ("landing/precipitation/a.csv", 1, "2;2015-12-31;06:00:00;0.4"),
    ("landing/stations/a.csv", 1, "2;name;1;58;15"),
]


def tables(spark):
    temp = readings(spark, "1;2016-01-02;06:00:00;9\n1;2014-01-02;06:00:00;\n01;2016-01-02;06:00:00;7")
    return temp, readings(spark, "2;2015-12-30;06:00:00;1")


def lines(spark, files=None):
    return spark.createDataFrame([x for x in LINES if files is None or x[0] in files], "file string, line_no bigint, line string")


def contents(spark, path):
    kept = [tuple(r) for r in store.stored_readings(spark, path).collect()]
    bad = [tuple(r)[:3] for r in store.bad_lines(spark, path).collect()]
    return sorted(kept, key=str), sorted(bad)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    store.start_store(spark, path, *tables(spark))
    assert store.load_landed_files(spark, path, lines(spark))
    return path, contents(spark, path)


def test_result_and_second_run(spark, loaded):
    path, (kept, bad) = loaded
    by_key = {(r[0], r[1], str(r[2])): r[4:] for r in kept}
    assert by_key == {("temperature", "1", "2016-01-02"): (3.5, "G", "landing/temperature/b.csv", 1),
                      ("temperature", "01", "2016-01-02"): (7.0, "G", None, None), ("temperature", "1", "2014-01-02"): (None, "G", None, None),
                      ("precipitation", "2", "2015-12-31"): (0.4, None, "landing/precipitation/a.csv", 1),
                      ("precipitation", "2", "2015-12-30"): (1.0, "G", None, None)}
    assert bad == [LINES[0], LINES[4]]
    assert not store.load_landed_files(spark, path, lines(spark)) and contents(spark, path) == (kept, bad)


@pytest.mark.parametrize("files", [["landing/temperature/a.csv", "landing/temperature/b.csv", "landing/precipitation/a.csv"],
                                   ["landing/temperature/b.csv", "landing/precipitation/a.csv", "landing/temperature/a.csv"]])
def test_files_one_by_one_give_the_same(spark, tmp_path, loaded, files):
    store.start_store(spark, str(tmp_path), *tables(spark))
    for file in files:
        store.load_landed_files(spark, str(tmp_path), lines(spark, [file]))
    assert contents(spark, str(tmp_path)) == loaded[1]


@pytest.mark.parametrize("stop_at", range(6))
def test_a_stop_before_any_write_loses_and_doubles_nothing(spark, tmp_path, loaded, monkeypatch, stop_at):
    writes, real = [], DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == stop_at + 1:
            raise OSError("stopped")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", failing)
    with pytest.raises(OSError):
        store.start_store(spark, str(tmp_path), *tables(spark))
        store.load_landed_files(spark, str(tmp_path), lines(spark))
    monkeypatch.undo()
    store.start_store(spark, str(tmp_path), *tables(spark))
    store.load_landed_files(spark, str(tmp_path), lines(spark))
    assert contents(spark, str(tmp_path)) == loaded[1]


def test_command_line(spark, data_dir, tmp_path, capsys):
    for step in ("start", "load", "load"):
        upkeep.main([step, str(tmp_path), f"{data_dir}/sf0.001"])
    assert capsys.readouterr().out.splitlines() == ["loaded new files", "no new files"]
    assert store.stored_readings(spark, str(tmp_path)).where("file is not null").count() > 0
