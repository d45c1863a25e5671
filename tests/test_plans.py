"""Physical plans: built-in expressions only, filters and column pruning at
the scan, and a single pass over the history for a forecast."""

import contextlib
import io
import os
import re

import pytest

from stationframe import jobs

PLANNED = ["yearly_extremes", "yearly_max_stations", "monthly_reading_counts", "station_monthly_midrange",
           "screen_stations_by_day", "regional_monthly_precipitation", "hottest_station_days_top10", "warm_spells",
           "rolling_7day_mean", "duplicate_readings_report", "late_arrivals_report", "upsert_temperature_readings",
           "kernel_forecast", "kernel_forecast_batch", "kernel_forecast_map", "bandwidth_grid_search",
           "load_temperature_lines", "landed_file_manifest", "approx_station_median_temperature"]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def executed_scans(df, table: str) -> int:
    """How many scans of a table the finished query ran; a reused exchange counts once."""
    ran, _, rest = plan_text(df).partition("== Initial Plan ==")
    places = dict(re.findall(r"^\((\d+)\) Scan parquet.*?^Location: ([^\n]*)", rest, re.M | re.S))
    return sum(table in places[k] for k in re.findall(r"Scan parquet\s+\((\d+)\)", ran))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_year_filter_and_pruning_reach_the_scan(spark, folder):
    plan = plan_text(jobs.yearly_extremes(spark, folder))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(obs_date,1950-01-01)" in plan
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and all("station" not in line and "loaded_at" not in line for line in scan)


def test_forecast_reads_history_once(spark, folder):
    plan = plan_text(jobs.kernel_forecast(spark, folder))
    assert "LessThan(obs_date,2013-01-24)" in plan
    shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("obs_date" in line for line in shuffled)
    df = jobs.kernel_forecast(spark, folder)
    df.collect()
    assert executed_scans(df, "temperature_readings") == 1


@pytest.mark.parametrize("name", ["monthly_anomalies", "regional_monthly_anomalies"])
def test_anomalies_read_the_history_once(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    assert executed_scans(df, "temperature_readings") == 1


def test_duplicates_deal_out_the_readings_once(spark, folder):
    plan = plan_text(jobs.duplicate_readings_report(spark, folder))
    assert len([line for line in plan.splitlines() if "hashpartitioning" in line and "obs_time" in line]) == 1


def test_manifest_of_a_repeated_file_reads_the_lines_three_times(spark, tmp_path):
    rows = [(f"landing/temperature/{name}.txt", k, f"1;2016-01-0{k};06:00:00;1.{k};G") for name in "abc" for k in (1, 2)]
    rows[-1] = (*rows[-1][:2], "1;2016-01-02;06:00:00;9.9;G")
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/reading_lines.parquet")
    df = jobs.landed_file_manifest(spark, str(tmp_path))
    found = {r.file[-5]: r.duplicate_of and r.duplicate_of[-5] for r in df.collect()}
    assert found == {"a": "b", "b": "a", "c": None}
    assert executed_scans(df, "reading_lines") <= 3


@pytest.mark.parametrize("name", ["kernel_forecast_backtest", "bandwidth_grid_search"])
def test_forecasts_beside_readings_add_scans_of_the_test_days_only(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    assert executed_scans(df, "temperature_readings") <= 3


@pytest.mark.parametrize("name", ["kernel_forecast_batch", "kernel_forecast_days", "bandwidth_grid_search"])
def test_forecasts_sum_readings_before_moving_or_pairing_them(spark, folder, name):
    lines = plan_text(getattr(jobs, name)(spark, folder), "simple").splitlines()
    depth = [re.search(r"[A-Za-z]|$", line).start() for line in lines]
    scans = [k for k, line in enumerate(lines) if "FileScan" in line and "value#" in line.split("Batched")[0]]
    assert scans
    for scan in scans:
        above, at = [], scan
        for k in range(scan - 1, -1, -1):
            if depth[k] < depth[at]:
                above.append(lines[k])
                at = k
        moved = next(k for k, line in enumerate(above) if "Exchange" in line or "Join" in line)
        assert any("HashAggregate" in line for line in above[:moved]), above[moved]


def test_bandwidth_search_pairs_places_and_stations_once(spark, folder):
    joins = [line for line in plan_text(jobs.bandwidth_grid_search(spark, folder), "simple").splitlines()
             if "Join" in line and "slice#" in line]
    assert joins and not any("h_days#" in line for line in joins)


@pytest.mark.parametrize("name", ["kernel_forecast_batch", "kernel_forecast_days"])
def test_sums_of_each_date_and_station_stay_in_their_task(spark, folder, name):
    moved = [line for line in plan_text(getattr(jobs, name)(spark, folder), "simple").splitlines() if "hashpartitioning" in line]
    assert moved and not any("target_date#" in line and "station#" in line for line in moved)


@pytest.mark.parametrize("name", ["kernel_forecast", "kernel_forecast_batch", "kernel_forecast_days", "kernel_forecast_map",
                                  "kernel_forecast_backtest", "bandwidth_grid_search"])
def test_building_a_forecast_runs_nothing(spark, folder, name):
    sc = spark.sparkContext
    sc.setJobGroup(f"build {name}", "only builds the query")
    try:
        getattr(jobs, name)(spark, folder)
    finally:
        sc.setJobGroup("tests", "")
    assert not sc.statusTracker().getJobIdsForGroup(f"build {name}")


def test_yearly_extremes_broadcast_is_bounded(spark, folder):
    plan = plan_text(jobs.yearly_max_stations(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _all_jobs():
    import inspect
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and not n.startswith("stream_") and n != "nearest_stations")


# Jobs that pair the history with a list of target dates on obs_date <
# target_date; every other job joins on equal keys only.
DATE_PAIRING = {"kernel_forecast", "kernel_forecast_as_written", "kernel_forecast_batch", "kernel_forecast_days",
                "kernel_forecast_map", "kernel_forecast_backtest", "bandwidth_grid_search"}


@pytest.mark.parametrize("name", _all_jobs())
def test_no_cartesian_products(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan
    if name not in DATE_PAIRING:
        assert "NestedLoopJoin" not in plan, name
