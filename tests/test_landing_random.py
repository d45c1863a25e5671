"""The Spark loaders agree with a plain-Python reading of the loading rules on
randomly damaged lines. The lines are made up for the test."""

import datetime as dt
import random
import re

from stationframe.plans import ingest

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _python_parse(line: str, min_fields: int):
    text = line[1:] if line.startswith("﻿") else line
    text = text.strip()
    f = text.split(";")
    if len(f) < min_fields or f[0] == "station":
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", f[1])
    if not m:
        return None
    try:
        day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    h = re.match(r"([0-9]{2}):", f[2])
    if not h or int(h.group(1)) > 24:
        return None
    if not DECIMAL.fullmatch(f[3]):
        return None
    return (f[0], day, int(h.group(1)), float(f[3]), f[4] if len(f) >= 5 else None)


def _damage(rnd, line):
    choice = rnd.randrange(14)
    if choice == 0:
        return "﻿" + line
    if choice == 1:
        return " " + line + " \r"
    if choice == 2:
        return line.replace(".", ",", 1)
    if choice == 3:
        return ";".join(line.split(";")[:rnd.randint(1, 4)])
    if choice == 4:
        return line.replace("-0", "-", 1)
    if choice == 5:
        return line.replace("-", "-3", 1).replace("-31", "-30", 1)
    if choice == 6:
        return line + ";extra;fields"
    if choice == 7:
        return line.replace(":00:00", ":00", 1).replace(";0", ";", 1)
    if choice == 8:
        parts = line.split(";")
        parts[3] = rnd.choice(["NaN", "", "1e5", "+2.5", ".5", "7.", "--1"])
        return ";".join(parts)
    if choice == 9:
        return "station;date;time;value;quality"
    if choice == 10:
        parts = line.split(";")
        parts[2] = rnd.choice(["24:00:00", "25:00:00", "7:00", "0x:00"])
        return ";".join(parts)
    if choice == 11:
        return "#" + "=" * rnd.randint(1, 50)
    if choice == 12:
        parts = line.split(";")
        parts[1] = rnd.choice(["2016-02-29", "2015-02-29", "2016-13-01", "2016-4-31", "16-01-01"])
        return ";".join(parts)
    return line


def test_loaders_match_python_rules(spark):
    rnd = random.Random(11)
    rows = []
    for kind, fields in (("temperature", 5), ("precipitation", 4)):
        for i in range(600):
            d = dt.date(2016, 1, 1) + dt.timedelta(days=rnd.randrange(366))
            base = [f"{rnd.randrange(100000):06d}", d.isoformat(), f"{rnd.randrange(24):02d}:00:00",
                    f"{rnd.uniform(-30, 30):.1f}"] + (["G"] if fields == 5 or rnd.random() < 0.5 else [])
            rows.append((f"landing/{kind}/f{i % 7}.csv", i + 1, _damage(rnd, ";".join(base))))
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    for kind, fields, load in (("temperature", 5, ingest.load_temperature_lines),
                               ("precipitation", 4, ingest.load_precipitation_lines)):
        got = {(r.file, r.line_no): (r.station, r.obs_date, r.obs_hour, r.value, r.quality)
               for r in load(lines).collect()}
        want = {}
        for file, line_no, line in rows:
            if file.startswith(f"landing/{kind}/"):
                parsed = _python_parse(line, fields)
                if parsed is not None:
                    want[(file, line_no)] = parsed
        assert got == want, kind
