"""Every job as a function of a session and the folder holding the stored
tables (``<name>.parquet`` for each table), returning the result DataFrame.

Jobs that keep state (streams, merges) write under the session's shared
checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationframe.plans import approx, climate, forecast, heat, ingest, landing_store, learned, neighbour_series, quality, rainfall, regional, spatial
from stationframe.session import run_dir
from stationframe.sources.tables import read_table
from stationframe.streaming import jobs as streams
from stationframe.streaming.silence import run_silent_stations
from stationframe.streaming.sources import stream_table


def _temp(spark, folder):
    return read_table(spark, folder, "temperature_readings")


def _precip(spark, folder):
    return read_table(spark, folder, "precipitation_readings")


def _stations(spark, folder):
    return read_table(spark, folder, "stations")


def _regions(spark, folder):
    return read_table(spark, folder, "region_stations")


def _lines(spark, folder):
    return read_table(spark, folder, "reading_lines")


# Temperature analyses.
def yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest temperature of each year 1950-2014, one row per year."""
    return climate.yearly_extremes(_temp(spark, folder))


def yearly_max_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading equal to its year's highest temperature (1950-2014), with its station; ties kept."""
    return climate.yearly_max_stations(_temp(spark, folder))


def yearly_min_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading equal to its year's lowest temperature (1950-2014), with its station; ties kept."""
    return climate.yearly_min_stations(_temp(spark, folder))


def monthly_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per month whose value truncated toward zero exceeds 10 degrees (1950-2014)."""
    return climate.monthly_exceedances(_temp(spark, folder))


def monthly_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable readings per month and those strictly above 10 degrees (1950-2014)."""
    return climate.monthly_reading_counts(_temp(spark, folder))


def monthly_stations_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per month with a truncated reading of at least 10 degrees (1950-2014)."""
    return climate.monthly_stations_at_least(_temp(spark, folder))


def monthly_stations_above(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per month with a reading strictly above 10 degrees (1950-2014)."""
    return climate.monthly_stations_above(_temp(spark, folder))


def station_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature of each station and month, every reading weighing equally (1950-2014)."""
    return climate.station_monthly_mean(_temp(spark, folder))


def station_monthly_midrange(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean of daily midrange temperatures per station, each observed day equal (1960-2014)."""
    return climate.station_monthly_midrange(_temp(spark, folder))


def screen_stations_by_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose top temperature is 25-30 and top single precipitation reading 100-200."""
    return climate.screen_stations_by_reading(_temp(spark, folder), _precip(spark, folder))


def screen_stations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose top daily maximum is 25-30 and top daily precipitation 100-200, on shared days."""
    return climate.screen_stations_by_day(_temp(spark, folder), _precip(spark, folder))


def station_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily minimum, maximum, midrange and reading count per station-day."""
    return climate.station_daily_extremes(_temp(spark, folder))


def station_daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation total and reading count per station-day."""
    return climate.station_daily_precipitation(_precip(spark, folder))


def station_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily maximum temperature beside daily precipitation total, for days in both series."""
    return climate.station_daily_weather(_temp(spark, folder), _precip(spark, folder))


def station_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly precipitation total and observed days per station."""
    return climate.station_monthly_precipitation(_precip(spark, folder))


def extreme_precipitation_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days with at least 100 mm, with the regions listing the station."""
    return climate.extreme_precipitation_days(_precip(spark, folder), _regions(spark, folder))


def station_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, lowest, highest and mean temperature per station and year."""
    return climate.station_yearly_summary(_temp(spark, folder))


def monthly_climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar month, the 1961-1990 mean of its monthly means."""
    return climate.monthly_climate_normals(_temp(spark, folder))


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each station-month's mean minus the station's 1961-1990 normal for that month."""
    return climate.monthly_anomalies(_temp(spark, folder))


def hottest_station_days_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the ten hottest station-days by daily maximum, ties at the cut kept."""
    return climate.hottest_station_days(_temp(spark, folder), 10)


def warm_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive days with daily maximum above 25 degrees."""
    return climate.warm_spells(_temp(spark, folder))


def frost_days_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Observed days and days with a minimum below zero, per station and year."""
    return climate.frost_days_per_year(_temp(spark, folder))


def growing_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Growing degree days above 5 degrees from daily midranges, per station and year."""
    return climate.growing_degree_days(_temp(spark, folder))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's longest run of consecutive dry observed days."""
    return climate.dry_spells(_precip(spark, folder))


def rolling_7day_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily midrange over each observed day and the six calendar days before it."""
    return climate.rolling_7day_mean(_temp(spark, folder))


def station_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of yearly mean temperature per station, per decade."""
    return climate.station_temperature_trend(_temp(spark, folder))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean temperature beside the previous calendar year's, per station."""
    return climate.year_over_year_change(_temp(spark, folder))


def temperature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per one-degree bin and year."""
    return climate.temperature_histogram(_temp(spark, folder))


def temperature_precipitation_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily maximum temperature and daily precipitation per station."""
    return climate.temperature_precipitation_correlation(_temp(spark, folder), _precip(spark, folder))


def station_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, observed days, first and last day per station and year."""
    return climate.station_coverage_by_year(_temp(spark, folder))


# Regional averages.
def regional_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly precipitation total over the reporting stations of one region (1993-2016)."""
    return regional.regional_monthly_precipitation(_precip(spark, folder), _regions(spark, folder))


def regional_monthly_precipitation_joined(spark: SparkSession, folder: str) -> DataFrame:
    """As the regional mean, with a station listed k times counted k times."""
    return regional.regional_monthly_precipitation_joined(_precip(spark, folder), _regions(spark, folder))


def all_regions_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """The regional monthly precipitation mean for every region at once."""
    return regional.all_regions_monthly_precipitation(_precip(spark, folder), _regions(spark, folder))


def regional_monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month, the mean of its stations' monthly mean temperatures."""
    return regional.regional_monthly_temperature(_temp(spark, folder), _regions(spark, folder))


# Registry and data quality.
def validate_station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids on several rows: row and version counts and position conflicts."""
    return quality.validate_station_registry(_stations(spark, folder))


def clean_station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One registry row per id whose rows agree."""
    return quality.clean_station_registry(_stations(spark, folder))


def readings_unknown_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in readings or region lists that the registry lacks, with row counts."""
    return quality.readings_unknown_stations(_temp(spark, folder), _precip(spark, folder), _regions(spark, folder),
                                             _stations(spark, folder))


def readings_outside_station_span(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dated outside their station's registered span."""
    return quality.readings_outside_station_span(_temp(spark, folder), _precip(spark, folder), _stations(spark, folder))


def duplicate_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and conflicting re-deliveries per table and station."""
    return quality.duplicate_readings_report(_temp(spark, folder), _precip(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored more than two days after they were taken, per table and month."""
    return quality.late_arrivals_report(_temp(spark, folder), _precip(spark, folder))


def value_range_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose value is missing, NaN or outside a plausible range."""
    return quality.value_range_outliers(_temp(spark, folder), _precip(spark, folder))


def quality_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and missing values per quality flag, table and year."""
    return quality.quality_flag_summary(_temp(spark, folder), _precip(spark, folder))


def station_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's longest break between observed days."""
    return quality.station_reporting_gaps(_temp(spark, folder))


def station_activity_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's first and last reading and whether it reports after closing."""
    return quality.station_activity_status(_stations(spark, folder), _temp(spark, folder), _precip(spark, folder))


def upsert_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current temperature table: the latest delivery of each reading."""
    return quality.upsert_readings(_temp(spark, folder))


def upsert_precipitation_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current precipitation table: the latest delivery of each reading."""
    return quality.upsert_readings(_precip(spark, folder))


def station_monthly_mean_current(spark: SparkSession, folder: str) -> DataFrame:
    """Station monthly means over the current temperature table."""
    return quality.station_monthly_mean_current(_temp(spark, folder))


# Station geometry.
def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other stations of every station."""
    return spatial.nearest_stations(_stations(spark, folder))


def station_distances_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and distance weight of every station from the default forecast place."""
    return spatial.station_distances_to_target(_stations(spark, folder))


def grid_cell_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean temperature per one-degree cell over its stations."""
    return spatial.grid_cell_monthly_mean(_temp(spark, folder), _stations(spark, folder))


# Forecasts.
def kernel_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel forecast at the default place and date for eleven hours."""
    return forecast.kernel_forecast(_temp(spark, folder), _stations(spark, folder))


def kernel_forecast_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The one-place forecast with swapped distance axes and elapsed-day season gap."""
    return forecast.kernel_forecast_as_written(_temp(spark, folder), _stations(spark, folder))


def kernel_forecast_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel forecasts for every stored forecast request."""
    return forecast.kernel_forecast_batch(_temp(spark, folder), _stations(spark, folder),
                                          read_table(spark, folder, "forecast_requests"))


def forecast_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each delivered forecast request can be answered, why not, and how many answers it needs."""
    return forecast.forecast_request_status(_temp(spark, folder), read_table(spark, folder, "forecast_request_inbox"))


def kernel_forecast_days(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel forecasts at the default place for every day of January 2013."""
    return forecast.kernel_forecast_days(_temp(spark, folder), _stations(spark, folder))


def kernel_forecast_map(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel forecast on a half-degree grid for one date and hour."""
    return forecast.kernel_forecast_map(_temp(spark, folder), _stations(spark, folder))


def kernel_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts beside the readings actually taken on the forecast date."""
    return forecast.kernel_forecast_backtest(_temp(spark, folder), _stations(spark, folder))


def bandwidth_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute forecast error for 27 bandwidth triples over one week."""
    return forecast.bandwidth_grid_search(_temp(spark, folder), _stations(spark, folder))


def forecast_history_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and season gaps and weights of every history reading."""
    return forecast.forecast_history_weights(_temp(spark, folder), _stations(spark, folder))


# Approximate aggregates and sampling.
def approx_monthly_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting stations per month."""
    return approx.approx_monthly_distinct_stations(_temp(spark, folder))


def approx_daily_precipitation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily totals per month."""
    return approx.approx_daily_precipitation_quantiles(_precip(spark, folder))


def approx_station_median_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median temperature per station."""
    return approx.approx_station_median_temperature(_temp(spark, folder))


def sample_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 1% Bernoulli sample of the temperature readings."""
    return approx.sample_temperature_readings(_temp(spark, folder))


# Landed text files.
def load_temperature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed temperature readings from landed text lines."""
    return ingest.load_temperature_lines(_lines(spark, folder))


def load_precipitation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed precipitation readings from landed text lines."""
    return ingest.load_precipitation_lines(_lines(spark, folder))


def load_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Station positions from landed registry lines."""
    return ingest.load_station_lines(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that fail parsing, with a reason."""
    return ingest.quarantine_bad_lines(_lines(spark, folder))


def landed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: kind, line counts and the file it duplicates."""
    return ingest.landed_file_manifest(_lines(spark, folder))


# Streams, each run to completion over what is available.
def stream_ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed landed lines into a deduplicated readings table."""
    out = run_dir(spark, "stream_ingest_reading_lines")
    return streams.run_ingest_reading_lines(spark, stream_table(spark, folder, "reading_lines"), out)


def stream_late_reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed temperature feed with readings over two days late set aside."""
    out = run_dir(spark, "stream_late_reading_quarantine")
    return streams.run_late_reading_quarantine(spark, stream_table(spark, folder, "temperature_readings"), out)


def stream_station_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily extremes per station kept current as readings stream in."""
    out = run_dir(spark, "stream_station_daily_extremes")
    return streams.run_station_daily_extremes(spark, stream_table(spark, folder, "temperature_readings"), out)


def stream_monthly_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reading counts kept current as readings stream in."""
    out = run_dir(spark, "stream_monthly_reading_counts")
    return streams.run_monthly_reading_counts(spark, stream_table(spark, folder, "temperature_readings"), out)


def stream_regional_daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation totals per region kept current as readings stream in."""
    out = run_dir(spark, "stream_regional_daily_precipitation")
    return streams.run_regional_daily_precipitation(
        spark, stream_table(spark, folder, "precipitation_readings"), _regions(spark, folder), out)


def stream_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests answered once each as they stream in."""
    out = run_dir(spark, "stream_forecast_requests")
    return streams.run_forecast_requests(spark, stream_table(spark, folder, "forecast_requests"),
                                         _temp(spark, folder), _stations(spark, folder), out)


# Further analyses.
def monthly_precipitation_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar month, the 1961-1990 mean monthly precipitation total."""
    return climate.monthly_precipitation_normals(_precip(spark, folder))


def regional_monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month, the mean temperature anomaly of its stations."""
    return regional.regional_monthly_anomalies(_temp(spark, folder), _regions(spark, folder))


def station_monthly_precipitation_current(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly precipitation totals per station over the current table (latest delivery wins)."""
    return quality.station_monthly_precipitation_current(_precip(spark, folder))


def rainfall_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation that each station exceeds on average once in 2, 10, 50 and 100 years."""
    return rainfall.rainfall_return_levels(_precip(spark, folder))


def regional_drought_index(spark: SparkSession, folder: str) -> DataFrame:
    """How unusually dry or wet each region's last three months were for the time of year."""
    return rainfall.regional_drought_index(_precip(spark, folder), _regions(spark, folder))


def rain_or_snow(spark: SparkSession, folder: str) -> DataFrame:
    """Each precipitation reading with its station's latest temperature by then, and whether it was snow."""
    return rainfall.rain_or_snow(_precip(spark, folder), _temp(spark, folder))


def gap_filled_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature of every station and day, missing days estimated from neighbouring stations."""
    return neighbour_series.gap_filled_daily_temperature(_temp(spark, folder), _stations(spark, folder))


def station_series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The year in which each station's temperature most likely shifted against its neighbours."""
    return neighbour_series.station_series_breaks(_temp(spark, folder), _stations(spark, folder))


def temperature_neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings beside their neighbours' of the same hour, those that disagree marked as suspect."""
    return neighbour_series.temperature_neighbour_check(_temp(spark, folder), _stations(spark, folder))


def overlapping_warm_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Warm spells of neighbouring stations that share days."""
    return heat.overlapping_warm_spells(_temp(spark, folder), _stations(spark, folder))


def heat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping warm spells of neighbouring stations joined into heat events."""
    return heat.heat_events(_temp(spark, folder), _stations(spark, folder))


def learned_temperature_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for all readings since 2013-01-24 by a model learned from those before and saved."""
    return learned.learned_temperature_model(_temp(spark, folder), _stations(spark, folder), f"{run_dir(spark, 'learned_temperature_model')}/model")


def stream_silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that fell silent for three days, each reported once as the temperature feed streams in."""
    return run_silent_stations(spark, stream_table(spark, folder, "temperature_readings"), run_dir(spark, "stream_silent_stations"))


def merge_landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings of both kinds after the landed files were loaded into a new store, each with the file it came from."""
    store = run_dir(spark, "merge_landed_readings")
    landing_store.start_store(spark, store, _temp(spark, folder), _precip(spark, folder))
    landing_store.load_landed_files(spark, store, _lines(spark, folder))
    return landing_store.stored_readings(spark, store)
