"""The factored kernel forecast equals the reading-by-reading formula on
random made-up histories, for several places, dates and hours at once."""

import datetime as dt
import math
import random

import pytest

from helpers import stations
from stationframe.operators.kernel import forecast
from stationframe.sources.tables import READINGS_SCHEMA


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6367 * math.asin(math.sqrt(min(1.0, h)))


def _brute(history, pos, place, date, hour, h_km, h_days, h_hours):
    num_s = den_s = num_p = den_p = 0.0
    d_target = date.timetuple().tm_yday
    for station, obs_date, obs_hour, value in history:
        if obs_date >= date:
            continue
        kd = math.exp(-(_hav(place, pos[station]) / h_km) ** 2)
        a = abs(obs_date.timetuple().tm_yday - d_target)
        ks = math.exp(-(min(a, 365 - a) / h_days) ** 2)
        b = abs(hour - obs_hour)
        kh = math.exp(-(min(b, 24 - b) / h_hours) ** 2)
        num_s += (kd + ks + kh) * value
        den_s += kd + ks + kh
        num_p += kd * ks * kh * value
        den_p += kd * ks * kh
    if den_s == 0:
        return None
    return num_s / den_s, (num_p / den_p if den_p != 0 else None)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_histories(spark, seed):
    rnd = random.Random(seed)
    pos = {f"{i:03d}": (rnd.uniform(55, 69), rnd.uniform(11, 24)) for i in range(6)}
    pos["far"] = (-40.0, 170.0)
    history, rows = [], []
    for _ in range(400):
        s = rnd.choice(list(pos))
        d = dt.date(rnd.randint(1990, 2014), rnd.randint(1, 12), rnd.randint(1, 28))
        h = rnd.randint(0, 23)
        v = round(rnd.uniform(-20, 30), 1)
        copies = 2 if rnd.random() < 0.1 else 1
        for _ in range(copies):
            history.append((s, d, h, v))
            rows.append((s, d, f"{h:02d}:{rnd.randint(0, 59):02d}:00", v, "G", dt.datetime(2015, 1, 1)))
    rows.append(("001", dt.date(2000, 1, 1), "05:00:00", None, "G", dt.datetime(2015, 1, 1)))
    temp = spark.createDataFrame(rows, READINGS_SCHEMA)
    registry = stations(spark, [(k, v[0], v[1]) for k, v in pos.items()])
    dates = [dt.date(1989, 6, 1), dt.date(1995, 2, 28), dt.date(2004, 12, 31), dt.date(2013, 1, 24)]
    places = []
    for i, d in enumerate(dates):
        places.append((i, rnd.uniform(55, 69), rnd.uniform(11, 24), d, 100.0, 5.0))
    places.append((len(dates), 58.0, 15.0, dt.date(2013, 1, 24), 50.0, 2.0))
    place_df = spark.createDataFrame(places, "place long, lat double, lon double, target_date date, h_km double, "
                                             "h_days double")
    targets = [(p[0], h, 2.5) for p in places for h in (0, 7, 12, 24)]
    target_df = spark.createDataFrame(targets, "place long, target_hour int, h_hours double")
    got = {(r.place, r.target_hour): (r.pred_sum, r.pred_product)
           for r in forecast(temp, registry, place_df, target_df).collect()}
    for p in places:
        for h in (0, 7, 12, 24):
            want = _brute(history, pos, (p[1], p[2]), p[3], h, p[4], p[5], 2.5)
            if want is None:
                assert (p[0], h) not in got
                continue
            s, prod = got[(p[0], h)]
            assert s == pytest.approx(want[0], rel=1e-9, abs=1e-9)
            if want[1] is None:
                assert prod is None
            else:
                assert prod == pytest.approx(want[1], rel=1e-6, abs=1e-9)
