"""Streams give the batch result whatever the batch sizes, and a restart
from saved progress neither loses nor repeats rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from helpers import readings, regions
from stationframe.plans import climate
from stationframe.streaming import jobs as streams
from stationframe.streaming.sources import stream_table
from stationframe.sources.tables import READINGS_SCHEMA, read_table


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    """The sf0.001 reading tables split into several files each, so that a
    stream reading one file per trigger sees several micro-batches."""
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-parts-")
    for name in ("temperature_readings", "precipitation_readings", "forecast_requests", "reading_lines"):
        df = read_table(spark, src, name)
        df.repartition(4).write.parquet(f"{out}/{name}.parts")
        for i, f in enumerate(sorted(os.listdir(f"{out}/{name}.parts"))):
            if f.endswith(".parquet"):
                os.rename(f"{out}/{name}.parts/{f}", f"{out}/{name}-{i:03d}.parquet")
    return src, out


def _stream(spark, folder, name):
    return stream_table(spark, folder, name, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def part_folders(spark):
    """Both reading tables as Spark writes them: folders whose parts do not bear the table's name."""
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    rows = readings(spark, """
        A;2000-01-01;06:00:00;1.0
        A;2000-01-01;18:00:00;12.0
        B;2000-02-01;06:00:00;11.0""", loaded_at=dt.datetime(2000, 2, 20))
    for name in ("temperature_readings", "precipitation_readings"):
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_readings_from_a_folder_of_parts(spark, part_folders):
    out = tempfile.mkdtemp(prefix="stream-out-")
    late = streams.run_late_reading_quarantine(spark, _stream(spark, part_folders, "temperature_readings"), out)
    assert sorted((r.station, r.value) for r in late.collect()) == [("A", 1.0), ("A", 12.0), ("B", 11.0)]


def test_monthly_counts_from_a_folder_of_parts(spark, part_folders):
    out = tempfile.mkdtemp(prefix="stream-out-")
    monthly = streams.run_monthly_reading_counts(spark, _stream(spark, part_folders, "temperature_readings"), out)
    assert sorted(map(tuple, monthly.collect())) == [(2000, 1, 2, 1), (2000, 2, 1, 1)]


def test_regional_totals_from_a_folder_of_parts(spark, part_folders):
    out = tempfile.mkdtemp(prefix="stream-out-")
    regional = streams.run_regional_daily_precipitation(spark, _stream(spark, part_folders, "precipitation_readings"),
                                                        regions(spark, [("North", "A"), ("North", "B")]), out)
    assert sorted((r.total, r.n_stations) for r in regional.collect()) == [(11.0, 1), (13.0, 1)]


def test_daily_extremes_from_a_folder_of_parts(spark, part_folders):
    out = tempfile.mkdtemp(prefix="stream-out-")
    daily = streams.run_station_daily_extremes(spark, _stream(spark, part_folders, "temperature_readings"), out)
    assert sorted((r.station, r.min_value, r.max_value, r.n_readings) for r in daily.collect()) == [("A", 1.0, 12.0, 2), ("B", 11.0, 11.0, 1)]


@pytest.fixture(scope="module")
def partition_folders(spark):
    """Both reading tables in partition folders, by a column of their own and by the year, which is none."""
    folder = tempfile.mkdtemp(prefix="stream-partitions-")
    rows = readings(spark, """
        A;1999-12-31;06:00:00;1.0;G
        A;1999-12-31;18:00:00;12.0;Y
        B;2000-02-01;06:00:00;11.0;G""")
    for name in ("temperature_readings", "precipitation_readings"):
        rows.withColumn("year", F.year("obs_date")).write.partitionBy("year", "quality").parquet(f"{folder}/{name}.parquet")
    return folder


def test_monthly_counts_from_partition_folders(spark, partition_folders):
    feed = _stream(spark, partition_folders, "temperature_readings")
    assert feed.columns == READINGS_SCHEMA.names
    monthly = streams.run_monthly_reading_counts(spark, feed.where("quality IS NOT NULL"), tempfile.mkdtemp(prefix="stream-out-"))
    assert sorted(map(tuple, monthly.collect())) == [(1999, 12, 2, 1), (2000, 2, 1, 1)]


def test_regional_totals_from_partition_folders(spark, partition_folders):
    regional = streams.run_regional_daily_precipitation(spark, _stream(spark, partition_folders, "precipitation_readings"),
                                                        regions(spark, [("North", "A"), ("North", "B")]), tempfile.mkdtemp(prefix="stream-out-"))
    assert sorted((r.total, r.n_stations) for r in regional.collect()) == [(11.0, 1), (13.0, 1)]


def test_daily_extremes_from_partition_folders(spark, partition_folders):
    daily = streams.run_station_daily_extremes(spark, _stream(spark, partition_folders, "temperature_readings"), tempfile.mkdtemp(prefix="stream-out-"))
    assert sorted((r.station, r.min_value, r.max_value, r.n_readings) for r in daily.collect()) == [("A", 1.0, 12.0, 2), ("B", 11.0, 11.0, 1)]


def test_daily_extremes_in_batches_and_restart(spark, parts):
    src, folder = parts
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = streams.run_station_daily_extremes(spark, _stream(spark, folder, "temperature_readings"), out).collect()
    again = streams.run_station_daily_extremes(spark, _stream(spark, folder, "temperature_readings"), out).collect()
    expected = climate.station_daily_extremes(read_table(spark, src, "temperature_readings")).collect()
    assert rows_match(first, expected)[0]
    assert rows_match(again, expected)[0]


def test_monthly_counts_and_regional_totals(spark, parts):
    src, folder = parts
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = streams.run_monthly_reading_counts(spark, _stream(spark, folder, "temperature_readings"), out).collect()
    temp = read_table(spark, src, "temperature_readings")
    expected = climate.monthly_reading_counts(temp, first_year=None, last_year=None).collect()
    assert rows_match(got, expected)[0]
    regions = read_table(spark, src, "region_stations")
    out2 = tempfile.mkdtemp(prefix="stream-out-")
    got = streams.run_regional_daily_precipitation(
        spark, _stream(spark, folder, "precipitation_readings"), regions, out2).collect()
    assert len(got) > 0 and all(r.n_stations >= 1 for r in got)


def test_late_quarantine_restart_has_no_duplicates(spark, parts):
    src, folder = parts
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = streams.run_late_reading_quarantine(spark, _stream(spark, folder, "temperature_readings"), out).count()
    second = streams.run_late_reading_quarantine(spark, _stream(spark, folder, "temperature_readings"), out).count()
    assert first == second > 0
    main = spark.read.parquet(f"{out}/readings").count()
    assert main + first == read_table(spark, src, "temperature_readings").count()


def test_ingest_dedupes_and_restarts(spark, parts):
    src, folder = parts
    out = tempfile.mkdtemp(prefix="stream-out-")
    a = streams.run_ingest_reading_lines(spark, _stream(spark, folder, "reading_lines"), out)
    n = a.count()
    b = streams.run_ingest_reading_lines(spark, _stream(spark, folder, "reading_lines"), out)
    assert b.count() == n == a.distinct().count()
    assert set(r.kind for r in b.select("kind").distinct().collect()) == {"temperature", "precipitation"}


def test_forecast_requests_answered_once(spark, parts):
    src, folder = parts
    out = tempfile.mkdtemp(prefix="stream-out-")
    temp, stations = read_table(spark, src, "temperature_readings"), read_table(spark, src, "stations")
    first = streams.run_forecast_requests(spark, _stream(spark, folder, "forecast_requests"), temp, stations, out)
    n = first.count()
    again = streams.run_forecast_requests(spark, _stream(spark, folder, "forecast_requests"), temp, stations, out)
    assert again.count() == n
    assert again.groupBy("request_id", "target_hour").count().where(F.col("count") > 1).count() == 0


def test_compacted_batch_table_reads_the_same(spark, parts):
    src, folder = parts
    out = tempfile.mkdtemp(prefix="stream-out-")
    before = streams.run_station_daily_extremes(spark, _stream(spark, folder, "temperature_readings"), out).collect()
    assert streams.compact_batch_table(spark, f"{out}/daily", ["station", "obs_date"]) is not None
    after = streams.read_batch_table(spark, f"{out}/daily", ["station", "obs_date"]).collect()
    cols = ["station", "obs_date", "min_value", "max_value", "n_readings"]
    assert rows_match([tuple(r[c] for c in cols) for r in before], [tuple(r[c] for c in cols) for r in after])[0]
