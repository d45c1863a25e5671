"""Hand-worked and brute-force cases for rainfall, neighbour, heat-event, silence and learned-model jobs."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import readings, regions, stations
from stationframe.functions.normal import normal_quantile
from stationframe.operators.asof import latest_before
from stationframe.operators.graph import linked_groups
from stationframe.plans import climate, heat, learned, rainfall
from stationframe.streaming.silence import run_silent_stations


def test_normal_quantile(spark):
    p = [1e-9, 0.001, 0.02425, 0.0749, 0.076, 0.3, 0.5, 0.9, 0.9999]
    found = spark.createDataFrame([(x,) for x in p], "p double").select("p", normal_quantile(F.col("p")).alias("x")).collect()
    assert all(math.isclose(r.x, statistics.NormalDist().inv_cdf(r.p), rel_tol=1e-12, abs_tol=1e-13) for r in found)
    assert spark.range(1).select(normal_quantile(F.lit(1.0))).first()[0] is None


def test_drought_index_shares_ranks_and_crosses_the_year(spark):
    rain = {(2000, 11): 5, (2000, 12): 1, (2001, 1): 3, (2001, 11): 4, (2001, 12): 2, (2002, 1): 3, (2002, 2): 9, (2003, 1): 7}
    lines = "\n".join(f"1;{y}-{m:02}-05;06:00:00;{v}" for (y, m), v in rain.items())
    rows = rainfall.regional_drought_index(readings(spark, lines), regions(spark, [("R", "1"), ("R", "1")])).collect()
    alone, shared = (round(statistics.NormalDist().inv_cdf((r - 0.44) / (n + 0.12)), 6) for r, n in ((1, 1), (1.5, 2)))
    assert sorted(map(tuple, rows)) == [("R", 2001, 1, 9.0, 2, shared), ("R", 2002, 1, 9.0, 2, shared), ("R", 2002, 2, 14.0, 1, alone)]


def test_return_levels_skip_incomplete_years(spark):
    tops = [20.0, 35.0, 28.0, 50.0, 22.0, 31.0, 27.0, 44.0, 25.0, 30.0]
    lines = [f"1;{2000 + k}-{m:02}-01;06:00:00;{top if m == 7 else 1}" for k, top in enumerate(tops) for m in range(1, 13)]
    lines += ["1;2010-07-01;06:00:00;400", "2;2000-01-01;06:00:00;9", *lines[:5]]
    rows = {r.return_period: (r.station, r.n_years, r.level_mm) for r in rainfall.rainfall_return_levels(readings(spark, "\n".join(lines))).collect()}
    b = statistics.stdev(tops) * math.sqrt(6) / math.pi
    assert {t: (s, n) for t, (s, n, _) in rows.items()} == dict.fromkeys((2, 10, 50, 100), ("1", 10))
    assert math.isclose(rows[50][2], statistics.mean(tops) - 0.5772156649 * b - b * math.log(-math.log(1 - 1 / 50)))


def test_latest_before_matches_a_plain_search(spark):
    rng, start = random.Random(2), dt.datetime(2000, 1, 1)
    keys = ["hot"] * 6 + ["cold", "none", None]
    rows = [(k, rng.choice(keys), start + dt.timedelta(hours=6 * rng.randrange(900)), 7.0) for k in range(500)] + [(500, "hot", None, 1.0)]
    past = [(rng.choice(["hot", "hot", "cold", None]), start + dt.timedelta(hours=6 * rng.randrange(900)), rng.choice([1.0, 2.0, 3.0])) for _ in range(120)]
    found = latest_before(spark.createDataFrame(rows, "id int, k string, at timestamp_ntz, other double"),
                          spark.createDataFrame(past, "k string, at timestamp_ntz, x double"), "k", "at", "x").collect()
    expected = {}
    for i, k, at, _ in rows:
        earlier = [(t, x) for key, t, x in past if k is not None and key == k and at is not None and t <= at]
        expected[i] = max(earlier, default=(None, None))[::-1]
    assert {r.id: (r.x, r.x_at) for r in found} == expected and len(found) == len(rows)


def test_snow_keeps_to_current_plausible_readings(spark):
    rain = readings(spark, """a;2010-03-05;06:00:00;2
        a;2010-03-05;06:00:00;2
        a;2010-01-31;23:00:00;0
        a;2010-01-01;00:00:00;4
        b;2010-01-31;23:00:00;600
        b;2010-01-31;22:00:00;1""")
    rain = rain.unionByName(rain.where("station = 'b'").withColumn("station", F.lit(None).cast("string")))
    temp = readings(spark, """a;2010-01-31;22:30:00;-5
        a;2010-01-31;23:30:00;70
        a;2010-03-05;07:00:00;9""")
    temp = temp.unionByName(temp.where("value = -5").withColumns({"value": F.lit(0.5), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 1 DAY")}))
    temp = temp.unionByName(temp.withColumn("station", F.lit(None).cast("string")))
    found = {(r.station, r.obs_date.month, r.value): (r.temperature, r.snow) for r in rainfall.rain_or_snow(rain, temp).collect()}
    assert found == {("a", 3, 2.0): (0.5, None), ("a", 1, 0.0): (0.5, None), ("a", 1, 4.0): (None, None), ("b", 1, 1.0): (None, None), (None, 1, 1.0): (None, None)}


def test_linked_groups_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(4).shuffle(chain)
    links = [(f"{a:03}", f"{b:03}") for a, b in zip(chain, chain[1:])] + [("x", "y"), ("y", "x"), ("z", "z")]
    found = {r["member"]: r["first"] for r in linked_groups(spark.createDataFrame(links, "p string, q string")).collect()}
    assert found == {**{f"{k:03}": "000" for k in chain}, "x": "x", "y": "x", "z": "z"}
    assert linked_groups(spark.createDataFrame([], "p string, q string")).count() == 0


def spell(station, start, days):
    first = dt.date.fromisoformat(start)
    return [f"{station};{first + dt.timedelta(days=k)};12:00:00;26" for k in range(days)]


def test_overlaps_and_heat_events(spark):
    # Seven stations in a row: 1 and 7 are too far apart to be neighbours, yet one event joins them.
    places = stations(spark, [(str(k), 58.0, 10.0 + k * k / 50) for k in range(1, 8)])
    temp = readings(spark, "\n".join([*spell("1", "2010-06-28", 40), *spell("2", "2010-07-30", 5), *spell("2", "2010-08-05", 3),
                                      *spell("6", "2010-08-03", 4), *spell("7", "2010-08-06", 3), *spell("3", "2011-07-01", 3), *spell("9", "2010-07-01", 9)]))
    overlaps = {tuple(map(str, r)) for r in heat.overlapping_warm_spells(temp, places).collect()}
    assert ("1", "2010-06-28", "2", "2010-07-30", "2010-07-30", "2010-08-03", "5") in overlaps
    assert ("1", "2010-06-28", "2", "2010-08-05", "2010-08-05", "2010-08-06", "2") in overlaps
    assert ("6", "2010-08-03", "7", "2010-08-06", "2010-08-06", "2010-08-06", "1") in overlaps
    assert not any({o[0], o[2]} == {"1", "7"} for o in overlaps)
    events = [tuple(r) for r in heat.heat_events(temp, places).collect()]
    assert events == [("1", dt.date(2010, 6, 28), dt.date(2010, 8, 8), ["1", "2", "6", "7"], 5, 40 + 5 + 3 + 4 + 3)]


def test_silences_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    start, rng, rows = dt.datetime(2010, 1, 1), random.Random(8), []
    for station in "abc":
        at = start
        while at < start + dt.timedelta(days=60):
            rows.append((station, at.date(), at.strftime("%H:%M:%S"), 1.0, "G", at + dt.timedelta(hours=rng.choice([0, 1, 48, 49]))))
            at += dt.timedelta(hours=rng.choice([3, 24, 72, 73, 100]))
    rows.sort(key=lambda r: r[5])
    schema = "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp_ntz"

    def land(part, number, folder):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed/part={number:03}")

    def run(folder):
        feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("basePath", f"{folder}/feed").parquet(f"{folder}/feed/*")
        return sorted(map(tuple, run_silent_stations(spark, feed, f"{folder}/out").collect()))

    moments = {}
    for s, day, time, _, _, loaded in rows:
        at = dt.datetime.combine(day, dt.time.fromisoformat(time))
        if loaded - at <= dt.timedelta(hours=48):
            moments.setdefault(s, []).append(at)
    newest = max(map(max, moments.values()))
    expected = sorted((s, t) for s, all_t in moments.items() for t in all_t
                      if newest > t + dt.timedelta(hours=120) and not any(t < u <= t + dt.timedelta(hours=72) for u in all_t))
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    land(rows + rows[:9], 0, whole)
    for k in range(4):
        land(rows[k * 10:(k + 1) * 10], k, parts)
    early = run(parts)
    for k in range(4, len(rows) // 10 + 1):
        land(rows[k * 10:(k + 1) * 10], k, parts)
    assert len(expected) > 5 and run(whole) == expected
    assert run(parts) == expected and 0 < len(early) < len(expected) and set(early) <= set(expected)


def test_the_saved_model_predicts_without_history(spark, tmp_path):
    places = stations(spark, [("a", 58.0, 15.0), ("b", 62.0, 16.0)])
    days = [dt.date(2011, 1, 1) + dt.timedelta(days=k) for k in range(0, 1000, 3)]
    lines = [f"{s};{d};{h:02}:00:00;{round(8 - 10 * math.cos(2 * math.pi * d.timetuple().tm_yday / 365.25) - (s == 'b') * 4 + (h == 12) * 2, 1)}"
             for d in days for s in "ab" for h in (0, 12)]
    temp, model = readings(spark, "\n".join(lines)), str(tmp_path / "model")
    rows = learned.learned_temperature_model(temp, places, model).collect()
    assert len(rows) == sum(d >= dt.date(2013, 1, 24) for d in days) * 4
    assert max(abs(r.prediction - r.value) for r in rows) < 0.5
    alone = learned.predict_temperature(spark, model, learned.known_readings(readings(spark, "a;2030-07-01;12:00:00;0"), places)).first()
    assert 17 < alone.prediction < 21
    later = temp.where("obs_date >= '2013-01-24'")
    assert learned.learned_temperature_model(later, places, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("value", [float("inf"), float("-inf")])
def test_infinite_readings_do_not_end_a_job(spark, value):
    temp = readings(spark, f"a;2010-01-01;06:00:00;{value}\na;2010-01-02;06:00:00;10.9\na;2010-01-02;07:00:00;11")
    hot = value > 0
    assert [r.n_readings for r in climate.monthly_exceedances(temp).collect()] == [1 + hot]
    assert [r.n_readings for r in climate.monthly_exceedances(temp, threshold=-1).collect()] == [2 + hot]
    assert [r.n_stations for r in climate.monthly_stations_at_least(temp).collect()] == [1]
    assert {(r.bin, r.n_readings) for r in climate.temperature_histogram(temp).collect()} == {(None, 1), (10, 1), (11, 1)}
