"""What each stream's table holds once all input has been processed, as SQL
over the stored tables (the streams must agree with it whatever the batches)."""

STREAM_LATE_READING_QUARANTINE_SQL = """
SELECT *, (epoch_us(loaded_at) - epoch_us(obs_date + CAST(obs_time AS TIME))) / 3600000000.0 AS delay_hours
FROM temperature_readings
WHERE epoch_us(loaded_at) - epoch_us(obs_date + CAST(obs_time AS TIME)) > 48 * 3600 * 1000000::BIGINT
"""

STREAM_STATION_DAILY_EXTREMES_SQL = """
SELECT station, obs_date, min(value) AS min_value, max(value) AS max_value,
       (max(value) + min(value)) / 2 AS midrange, count(*) AS n_readings
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""

STREAM_MONTHLY_READING_COUNTS_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       count(*) AS n_readings, CAST(count_if(value > 10) AS BIGINT) AS n_above
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""

STREAM_REGIONAL_DAILY_PRECIPITATION_SQL = """
WITH s AS (SELECT DISTINCT region, station FROM region_stations)
SELECT region, obs_date, round(sum(value), 6) AS total, count(DISTINCT p.station) AS n_stations
FROM precipitation_readings p JOIN s ON p.station = s.station
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""
