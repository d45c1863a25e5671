"""Text readers and writers round-trip; bad text fails; paths are never
overwritten by accident. The text lines are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from stationframe.sources import sinks, text
from stationframe.sources.tables import load_tables


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_readers_pick_fields_by_position(spark):
    d = tempfile.mkdtemp(prefix="text-")
    t = _write(d, "t.csv", ["007;2000-7-1;12:00:00;10.5;G;extra", "10;2000-07-02;06:30:00;-1.0;Y"])
    s = _write(d, "s.csv", ['001;Name "quoted";2.0;58.1;14.2;x;y;z'])
    rows = text.read_temperature(spark, t).collect()
    assert [(r.station, str(r.obs_date), r.obs_hour, r.value, r.quality) for r in rows] == [
        ("007", "2000-07-01", 12, 10.5, "G"), ("10", "2000-07-02", 6, -1.0, "Y")]
    assert [tuple(r) for r in text.read_stations(spark, s).collect()] == [("001", 58.1, 14.2)]


def test_precipitation_regions_and_views(spark):
    d = tempfile.mkdtemp(prefix="text-")
    rain = text.read_precipitation(spark, _write(d, "p.csv", ["007;2000-7-1;24:00:00;0.5;G", "10;2000-07-02;06:30:00;0"]))
    assert rain.columns == ["station", "obs_date", "obs_time", "obs_hour", "value"]
    assert [(r.station, str(r.obs_date), r.obs_hour, r.value) for r in rain.collect()] == [("007", "2000-07-01", 24, 0.5), ("10", "2000-07-02", 6, 0.0)]
    path = _write(d, "r.csv", ["007", "10;ignored", "007"])
    assert [tuple(r) for r in text.read_region_stations(spark, path).collect()] == [("007",), ("10",), ("007",)]
    listed = text.read_region_stations(spark, path, "West")
    assert {tuple(r) for r in listed.collect()} == {("007", "West"), ("10", "West")}
    text.register_views(rain_text=rain, west=listed)
    assert spark.sql("SELECT sum(value) FROM rain_text JOIN west USING (station)").first()[0] == 1.0


def test_bad_text_fails(spark):
    d = tempfile.mkdtemp(prefix="text-")
    for bad in ("station;date;time;value;quality", "1;2013-02-30;12:00:00;1.0;G", "1;2013-01-01;12:00:00;;G"):
        path = _write(d, f"bad{abs(hash(bad))}.csv", [bad])
        with pytest.raises(PySparkException):
            text.read_temperature(spark, path).collect()


def test_single_file_is_ordered_and_never_overwritten(spark, data_dir):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    from stationframe.plans import climate
    df = climate.yearly_extremes(tables.temperature_readings)
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "result")
    sinks.write_single_file(df, out, ["max_value", "year"])
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        keys = [(float(line.split(";")[1]), int(line.split(";")[0])) for line in fh.read().splitlines()]
    assert keys == sorted(keys) and len(keys) == df.count()
    with pytest.raises(Exception):
        sinks.write_single_file(df, out)
    part_out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "parts")
    sinks.write_parts(df, part_out)
    with pytest.raises(Exception):
        sinks.write_parts(df, part_out)
