"""Every job returns the same columns, with the same types, in the same order."""

import os

import pytest

from stationframe import jobs

SCHEMAS = {
    "all_regions_monthly_precipitation": "region string, year int, month int, mean_total double, n_stations bigint",
    "approx_daily_precipitation_quantiles": "year int, month int, n_days bigint, p50 double, p90 double, p99 double",
    "approx_monthly_distinct_stations": "year int, month int, n_stations_est bigint",
    "approx_station_median_temperature": "station string, n_readings bigint, median_est double",
    "bandwidth_grid_search": "h_km double, h_days double, h_hours double, n_test bigint, mae_sum double, mae_product double",
    "clean_station_registry": "station string, station_name string, height double, lat double, lon double, readings_from timestamp_ntz, readings_to timestamp_ntz, elevation double",
    "dry_spells": "station string, start_date date, end_date date, n_days int",
    "duplicate_readings_report": "source string, station string, n_rows bigint, n_repeats bigint, n_conflicting_keys bigint",
    "extreme_precipitation_days": "station string, obs_date date, total double, regions array<string>",
    "forecast_history_weights": "station string, obs_date date, obs_hour int, value double, distance_km double, season_gap int, distance_weight double, season_weight double",
    "frost_days_per_year": "station string, year int, n_days bigint, frost_days bigint",
    "grid_cell_monthly_mean": "cell_lat int, cell_lon int, year int, month int, mean_value double, n_stations bigint",
    "growing_degree_days": "station string, year int, gdd double, n_days bigint",
    "hottest_station_days_top10": "year int, rank int, station string, obs_date date, max_value double",
    "kernel_forecast": "target_hour int, pred_sum double, pred_product double",
    "kernel_forecast_as_written": "target_hour int, pred_sum double, pred_product double",
    "kernel_forecast_backtest": "station string, obs_time string, value double, pred_sum double, pred_product double, err_sum double, err_product double",
    "forecast_request_status": "request_id bigint, n_deliveries bigint, answered boolean, no_hours boolean, "
                               "no_history boolean, n_answers bigint",
    "kernel_forecast_batch": "request_id bigint, target_hour int, pred_sum double, pred_product double",
    "kernel_forecast_days": "target_date date, target_hour int, pred_sum double, pred_product double",
    "kernel_forecast_map": "lat double, lon double, pred_sum double, pred_product double",
    "landed_file_manifest": "file string, kind string, n_lines bigint, n_good bigint, n_bad bigint, duplicate_of string",
    "late_arrivals_report": "source string, year int, month int, n_rows bigint, n_late bigint, max_delay_hours double",
    "load_precipitation_lines": "file string, line_no bigint, station string, obs_date date, obs_hour int, value double, quality string",
    "load_station_lines": "file string, line_no bigint, station string, lat double, lon double",
    "load_temperature_lines": "file string, line_no bigint, station string, obs_date date, obs_hour int, value double, quality string",
    "monthly_anomalies": "station string, year int, month int, mean_value double, normal_value double, anomaly double",
    "monthly_climate_normals": "station string, month int, normal_value double, n_years bigint",
    "monthly_exceedances": "year int, month int, n_readings bigint",
    "monthly_precipitation_normals": "station string, month int, normal_total double, n_years bigint",
    "monthly_reading_counts": "year int, month int, n_readings bigint, n_above bigint",
    "monthly_stations_above": "year int, month int, n_stations bigint",
    "monthly_stations_at_least": "year int, month int, n_stations bigint",
    "nearest_stations": "station string, rank int, neighbour string, distance_km double",
    "quality_flag_summary": "source string, year int, quality string, n_rows bigint, n_null_value bigint",
    "quarantine_bad_lines": "file string, line_no bigint, line string, kind string, reason string",
    "readings_outside_station_span": "source string, station string, n_outside bigint, first_outside date, last_outside date",
    "readings_unknown_stations": "source string, station string, n_rows bigint",
    "regional_monthly_anomalies": "region string, year int, month int, mean_anomaly double, n_stations bigint",
    "regional_monthly_precipitation": "year int, month int, mean_total double",
    "regional_monthly_precipitation_joined": "year int, month int, mean_total double",
    "regional_monthly_temperature": "region string, year int, month int, mean_value double, n_stations bigint",
    "rolling_7day_mean": "station string, obs_date date, mean_7d double, n_days int",
    "sample_temperature_readings": "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp_ntz",
    "screen_stations_by_day": "station string, max_temp double, max_precip double",
    "screen_stations_by_reading": "station string, max_temp double, max_precip double",
    "station_activity_status": "station string, first_reading date, last_reading date, n_readings bigint, closed boolean, reports_after_close boolean",
    "station_coverage_by_year": "station string, year int, n_readings bigint, n_days bigint, first_day date, last_day date",
    "station_daily_extremes": "station string, obs_date date, min_value double, max_value double, midrange double, n_readings bigint",
    "station_daily_precipitation": "station string, obs_date date, total double, n_readings bigint",
    "station_daily_weather": "station string, obs_date date, max_temp double, precip_total double",
    "station_distances_to_target": "station string, distance_km double, distance_weight double",
    "station_monthly_mean": "year int, month int, station string, mean_value double",
    "station_monthly_mean_current": "year int, month int, station string, mean_value double",
    "station_monthly_midrange": "year int, month int, station string, mean_value double",
    "station_monthly_precipitation_current": "station string, year int, month int, total double, n_days bigint",
    "station_monthly_precipitation": "station string, year int, month int, total double, n_days bigint",
    "station_reporting_gaps": "station string, gap_days int, gap_start date, gap_end date",
    "station_temperature_trend": "station string, n_years bigint, slope_per_decade double, first_year int, last_year int",
    "station_yearly_summary": "station string, year int, n_readings bigint, min_value double, max_value double, mean_value double",
    "stream_forecast_requests": "request_id bigint, target_hour int, pred_sum double, pred_product double",
    "stream_ingest_reading_lines": "kind string, station string, obs_date date, obs_hour int, value double, quality string",
    "stream_late_reading_quarantine": "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp_ntz, delay_hours double",
    "stream_monthly_reading_counts": "year int, month int, n_readings bigint, n_above bigint",
    "stream_regional_daily_precipitation": "region string, obs_date date, total double, n_stations bigint",
    "stream_station_daily_extremes": "station string, obs_date date, min_value double, max_value double, midrange double, n_readings bigint",
    "temperature_histogram": "year int, bin int, n_readings bigint",
    "temperature_precipitation_correlation": "station string, n_days bigint, correlation double",
    "upsert_precipitation_readings": "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp_ntz",
    "upsert_temperature_readings": "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp_ntz",
    "validate_station_registry": "station string, n_rows bigint, n_versions bigint, positions_conflict boolean",
    "value_range_outliers": "source string, station string, obs_date date, obs_time string, value double, loaded_at timestamp_ntz, problem string",
    "warm_spells": "station string, start_date date, end_date date, n_days int, peak double",
    "year_over_year_change": "station string, year int, mean_value double, prev_mean double, change double",
    "yearly_extremes": "year int, max_value double, min_value double",
    "yearly_max_stations": "year int, value double, station string",
    "yearly_min_stations": "year int, value double, station string",
    "rainfall_return_levels": "station string, return_period int, n_years bigint, level_mm double",
    "regional_drought_index": "region string, year int, month int, total_3m double, n_years bigint, drought_index double",
    "rain_or_snow": "station string, obs_date date, obs_time string, value double, temperature double, temperature_at timestamp_ntz, snow boolean",
    "gap_filled_daily_temperature": "station string, obs_date date, value double, observed boolean, n_neighbours int",
    "station_series_breaks": "station string, n_years bigint, break_year int, statistic double, shift double",
    "temperature_neighbour_check": "station string, obs_date date, obs_time string, value double, n_neighbours int, difference double, suspect boolean",
    "overlapping_warm_spells": "station_a string, start_a date, station_b string, start_b date, overlap_start date, overlap_end date, n_days int",
    "heat_events": "first_station string, start_date date, end_date date, stations array<string>, n_spells bigint, station_days bigint",
    "learned_temperature_model": "station string, obs_date date, obs_time string, value double, prediction double",
    "merge_landed_readings": "kind string, station string, obs_date date, obs_time string, value double, quality string, file string, line_no bigint",
    "stream_silent_stations": "station string, silent_since timestamp_ntz",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
