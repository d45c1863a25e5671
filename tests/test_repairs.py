"""Cases that once failed or gave another result: constant series, samples under
other file splits, interrupted loads, and streams and loads without good lines."""

import datetime as dt

import pytest
from helpers import readings
from pyspark.sql import functions as F

from stationframe.operators.filters import sample_readings
from stationframe.outputs import write_result
from stationframe.plans import maintenance
from stationframe.plans.climate import temperature_precipitation_correlation


def test_correlation_is_null_for_a_station_without_rain(spark):
    def series(station, days, rain):
        first = dt.date(2000, 1, 1)
        return [[f"{station};{first + dt.timedelta(d)};06:00:00;{v}" for d, v in enumerate(values)]
                for values in ([d % 7 for d in range(days)], [rain(d) for d in range(days)])]

    parts = [series("1", 40, lambda d: 0.0), series("2", 2, lambda d: 0.0), series("3", 40, lambda d: 2.0 * (d % 7))]
    temp, rain = (readings(spark, "\n".join(x for p in parts for x in p[k])) for k in (0, 1))
    found = {r["station"]: r["correlation"] for r in temperature_precipitation_correlation(temp, rain).collect()}
    assert set(found) == {"1", "3"} and found["1"] is None
    assert found["3"] == pytest.approx(1.0)


def test_sample_is_the_same_under_other_file_splits(spark, tmp_path):
    spark.range(50_000).repartition(3).withColumn("value", F.col("id") % 2).write.parquet(str(tmp_path / "t"))
    found = []
    for size in ("64k", "128m"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({r["id"] for r in sample_readings(spark.read.parquet(str(tmp_path / "t")), 0.1, 7).collect()})
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and 4_500 < len(found[0]) < 5_500


def test_results_without_a_written_order_are_written_in_parallel(spark, tmp_path):
    df = spark.range(0, 600, 1, 6).select(F.col("id").alias("station"))
    write_result("rolling_7day_mean", df, str(tmp_path / "many"))
    write_result("screen_stations_by_reading", df, str(tmp_path / "one"))
    assert len(list((tmp_path / "many").glob("part-*"))) == 6
    assert len([p for p in (tmp_path / "one").rglob("*") if p.is_file() and p.name[0] not in "._"]) <= 1 or (tmp_path / "one").is_file()
    with pytest.raises(Exception):
        write_result("rolling_7day_mean", df, str(tmp_path / "many"))


def test_a_load_stopped_before_its_record_counts_once(spark, tmp_path):
    # Made-up lines of landed files.
    rows = [(f"landing/temperature/{k}.csv", 1, f"1;2016-01-0{k};06:00:00;{k}.5;G") for k in (1, 2)]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    out = str(tmp_path / "out")
    assert maintenance.load_new_files(spark, lines.limit(0), "temperature", out).count() == 0
    first = maintenance.load_new_files(spark, lines.where("file like '%1.csv'"), "temperature", out)
    assert first.count() == 1
    # The record of the first load is missing, as after a stop just before it.
    stopped = str(tmp_path / "stopped")
    spark.read.parquet(f"{out}/rows").write.partitionBy("batch").parquet(f"{stopped}/rows")
    assert maintenance.load_new_files(spark, lines, "temperature", stopped).count() == 2
