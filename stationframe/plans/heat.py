"""Warm spells of neighbouring stations: where they overlap, and the heat events they form together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.operators.graph import linked_groups
from stationframe.plans.climate import warm_spells
from stationframe.plans.spatial import nearest_stations
from stationframe.session import stored


def _overlaps(spells: DataFrame, stations: DataFrame) -> DataFrame:
    """Pairs of spells of neighbouring stations that share a day.

    A spell is listed under every calendar month it touches, and a pair is met in the month of its first shared day
    alone. So only spells of one month are compared, and no overlap appears twice.
    """
    near = nearest_stations(stations).select(F.least("station", "neighbour").alias("station_a"), F.greatest("station", "neighbour").alias("station_b")).distinct()
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    listed = spells.select("station", "start_date", "end_date", F.explode(months).alias("month"))
    a, b = (listed.select(F.col("station").alias(f"station_{s}"), F.col("start_date").alias(f"start_{s}"), F.col("end_date").alias(f"end_{s}"), "month") for s in "ab")
    start, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return (a.join(near, "station_a").join(b, ["station_b", "month"])
            .where((start <= end) & (F.trunc(start, "month") == F.col("month")))
            .select("station_a", "start_a", "station_b", "start_b", start.alias("overlap_start"), end.alias("overlap_end"),
                    (F.datediff(end, start) + 1).alias("n_days")))


def overlapping_warm_spells(temp: DataFrame, stations: DataFrame) -> DataFrame:
    """Each pair of warm spells of two neighbouring stations that share a day, with the shared days."""
    return _overlaps(stored(warm_spells(temp)), stations)


def heat_events(temp: DataFrame, stations: DataFrame) -> DataFrame:
    """Warm spells linked by overlaps between neighbours, over any number of links, as one event each: its days and stations."""
    spells = stored(warm_spells(temp))
    links = _overlaps(spells, stations).select(
        F.struct(F.col("station_a").alias("station"), F.col("start_a").alias("start_date")).alias("a"),
        F.struct(F.col("station_b").alias("station"), F.col("start_b").alias("start_date")).alias("b"))
    events = linked_groups(links).select("member.station", "member.start_date", F.col("first").alias("event"))
    return (spells.join(events, ["station", "start_date"]).groupBy("event")
            .agg(F.min(F.struct("start_date", "station")).alias("first"), F.max("end_date").alias("end_date"),
                 F.array_sort(F.collect_set("station")).alias("stations"), F.count("*").alias("n_spells"), F.sum("n_days").alias("station_days"))
            .select(F.col("first.station").alias("first_station"), F.col("first.start_date").alias("start_date"), "end_date", "stations", "n_spells", "station_days"))


_SPELLS_SQL = """
d AS (SELECT station, obs_date FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2 HAVING max(value) > 25),
g AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INT) AS run FROM d),
w AS (SELECT station, min(obs_date) AS s, max(obs_date) AS e FROM g GROUP BY station, run HAVING count(*) >= 3),
pos AS (SELECT DISTINCT station, lat, lon FROM stations),
one AS (SELECT * FROM pos WHERE station IN (SELECT station FROM pos GROUP BY station HAVING count(*) = 1)),
dist AS (SELECT x.station, y.station AS neighbour,
                row_number() OVER (PARTITION BY x.station ORDER BY 2 * 6367 * asin(sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2)
                  + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))), y.station) AS rank
         FROM one x JOIN one y ON x.station <> y.station),
near AS (SELECT DISTINCT least(station, neighbour) AS a, greatest(station, neighbour) AS b FROM dist WHERE rank <= 5),
o AS (SELECT near.a AS station_a, x.s AS start_a, near.b AS station_b, y.s AS start_b, greatest(x.s, y.s) AS overlap_start, least(x.e, y.e) AS overlap_end
      FROM near JOIN w x ON near.a = x.station JOIN w y ON near.b = y.station WHERE x.s <= y.e AND y.s <= x.e)
"""

OVERLAPPING_WARM_SPELLS_SQL = "WITH " + _SPELLS_SQL + """
SELECT *, CAST(overlap_end - overlap_start + 1 AS INT) AS n_days FROM o
"""

HEAT_EVENTS_SQL = "WITH RECURSIVE " + _SPELLS_SQL + """,
l AS (SELECT station_a || ' ' || start_a AS x, station_b || ' ' || start_b AS y FROM o UNION ALL SELECT station_b || ' ' || start_b, station_a || ' ' || start_a FROM o),
c AS (SELECT DISTINCT x AS node, x AS first FROM l UNION SELECT l.y, c.first FROM c JOIN l ON l.x = c.node),
e AS (SELECT node, min(first) AS event FROM c GROUP BY node)
SELECT min_by(station, (s, station)) AS first_station, min(s) AS start_date, max(w.e) AS end_date, list_sort(list(DISTINCT station)) AS stations,
       count(*) AS n_spells, CAST(sum(w.e - s + 1) AS BIGINT) AS station_days
FROM w JOIN e ON e.node = station || ' ' || s GROUP BY event
"""
