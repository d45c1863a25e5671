"""Parsing of landed lines. The lines are made up for the tests, including
deliberately broken ones."""

import pytest

from stationframe.plans import ingest

BOM = "﻿"

TEMPERATURE_LINES = [
    ("landing/temperature/2016/a.csv", 1, BOM + "001003;2016-10-17;06:00:00;12.1;G"),   # good after BOM
    ("landing/temperature/2016/a.csv", 2, "station;date;time;value;quality"),           # header
    ("landing/temperature/2016/a.csv", 3, "001019;2016-08-17;12:00:00;-4.5;G\r"),       # good, trailing CR
    ("landing/temperature/2016/a.csv", 4, " 086340;2016-10-31;18:00:00;13.5;G  "),      # good, spaces
    ("landing/temperature/2016/a.csv", 5, "001001;2016-11-05;18:00:00"),                # short
    ("landing/temperature/2016/a.csv", 6, "001002;2016-02-30;18:00:00;1.0;G"),          # impossible date
    ("landing/temperature/2016/a.csv", 7, "001002;2016-3-2;18:00:00;1.0;G"),            # good, unpadded date
    ("landing/temperature/2016/a.csv", 8, "001024;2016-08-30;12:00:00;-4,1;G"),         # decimal comma
    ("landing/temperature/2016/a.csv", 9, "001000;2016-10-13;18:00:00;NaN;G"),          # NaN
    ("landing/temperature/2016/a.csv", 10, "085460;2016-11-19;18:00:00;;G"),            # empty measure
    ("landing/temperature/2016/a.csv", 11, "086340;2016-12-04;06:00:00;11.4;G;x;y"),    # good, surplus fields
    ("landing/temperature/2016/a.csv", 12, "085460;2016-12-25;6:00;14.9;G"),            # one-digit hour
    ("landing/temperature/2016/a.csv", 13, "#" + "=" * 300),                            # junk
    ("landing/temperature/2016/a.csv", 14, "1020;2016-09-04;24:00:00;2.6;G"),           # good, hour 24, short id
    ("landing/temperature/2016/a.csv", 15, "1020;2016-09-04;25:00:00;2.6;G"),           # hour 25
]
PRECIPITATION_LINES = [
    ("landing/precipitation/2016/b.csv", 1, "001000;2016-10-03;06:00:00;0.7"),          # good, four fields
    ("landing/precipitation/2016/b.csv", 2, "001000;2016-10-03;06:00:00"),              # short
]
STATION_LINES = [
    ("landing/stations/c.csv", 1, "station;name;height;lat;lon;from;to;elevation"),      # header
    ("landing/stations/c.csv", 2, '001018;Al"asen Sol;2.0;55.605;12.5154;2012-02-29 00:00:00;;'),  # stray quote
    ("landing/stations/c.csv", 3, "001010;Malfors;2.0;62,35;21.2057"),                   # comma latitude
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(TEMPERATURE_LINES + PRECIPITATION_LINES + STATION_LINES,
                                 "file string, line_no long, line string")


def test_temperature_good_lines(lines):
    rows = {r.line_no: r for r in ingest.load_temperature_lines(lines).collect()}
    assert sorted(rows) == [1, 3, 4, 7, 11, 14]
    assert rows[1].station == "001003" and rows[1].value == 12.1 and rows[1].obs_hour == 6
    assert rows[4].station == "086340" and rows[4].quality == "G"
    assert str(rows[7].obs_date) == "2016-03-02"
    assert rows[14].station == "1020" and rows[14].obs_hour == 24


def test_precipitation_four_fields(lines):
    rows = ingest.load_precipitation_lines(lines).collect()
    assert [(r.line_no, r.quality) for r in rows] == [(1, None)]


def test_station_lines_keep_quotes(lines):
    rows = ingest.load_station_lines(lines).collect()
    assert [(r.station, r.lat, r.lon) for r in rows] == [("001018", 55.605, 12.5154)]


def test_quarantine_law(lines):
    bad = ingest.quarantine_bad_lines(lines).collect()
    good = (ingest.load_temperature_lines(lines).count() + ingest.load_precipitation_lines(lines).count()
            + ingest.load_station_lines(lines).count())
    assert len(bad) + good == lines.count()
    assert all(r.reason for r in bad)
    assert {r.line for r in bad if r.line_no == 2 and r.kind == "temperature"} == {"station;date;time;value;quality"}


def test_manifest_finds_files_delivered_twice(spark):
    # Made-up files: b repeats a under another name, c differs in one line.
    body = ["001;2016-01-01;00:00:00;1.0;G", "002;2016-01-01;00:00:00;2.0;G", "bad line"]
    rows = []
    for name, lines_ in (("a", body), ("b", body), ("c", body[:2] + ["other"]), ("d", body)):
        rows += [(f"landing/temperature/x/{name}.csv", i + 1, text) for i, text in enumerate(lines_)]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = {r.file.split("/")[-1][:-4]: (r.n_lines, r.n_good, r.n_bad, r.duplicate_of) for r in
           ingest.landed_file_manifest(df).collect()}
    assert got["a"] == (3, 2, 1, "landing/temperature/x/b.csv")
    assert got["b"] == (3, 2, 1, "landing/temperature/x/a.csv")
    assert got["d"][3] == "landing/temperature/x/a.csv"
    assert got["c"][3] is None
