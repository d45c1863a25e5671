"""Builders of small tables for tests."""

from __future__ import annotations

import datetime as dt

from stationframe.sources.tables import READINGS_SCHEMA, REGION_STATIONS_SCHEMA, STATIONS_SCHEMA

LOADED = dt.datetime(2016, 1, 1)


def readings(spark, lines: str, loaded_at=LOADED):
    """Readings from 'station;date;time;value[;quality]' lines."""
    rows = []
    for line in lines.strip().splitlines():
        f = line.strip().split(";")
        value = None if f[3] == "" else float(f[3])
        quality = f[4] if len(f) > 4 else "G"
        rows.append((f[0], dt.date.fromisoformat(f[1]), f[2], value, quality, loaded_at))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def stations(spark, rows):
    """Registry rows from (station, lat, lon) triples."""
    full = [(s, f"name {s}", 2.0, lat, lon, dt.datetime(1940, 1, 1), None, 100.0) for s, lat, lon in rows]
    return spark.createDataFrame(full, STATIONS_SCHEMA)


def regions(spark, pairs):
    return spark.createDataFrame(pairs, REGION_STATIONS_SCHEMA)
