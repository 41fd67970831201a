"""Weather jobs over a folder of Parquet tables (``observations``, ``stations``,
``country_areas``). Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyreel.functions.weather import decode_event_flags as decode_flags
from skyreel.operators import geo, quality
from skyreel.operators import weather as w
from skyreel.operators.arrivals import late_observation_watermark_counts as watermark_counts
from skyreel.plans.reports import weather_report as run_weather_report
from skyreel.sources.tables import COUNTRY_AREAS, OBSERVATIONS, STATIONS, new_work_dir, read_table, stored


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBSERVATIONS)


def enrich_observations(spark, tables_dir):
    """Every observation with Celsius temperature, month and season added."""
    return w.enrich_observations(_obs(spark, tables_dir))


def region_of_coordinates(spark, tables_dir):
    """Continental region of every distinct reported position."""
    return geo.region_of_points(_obs(spark, tables_dir))


def decode_event_flags(spark, tables_dir):
    """The six event booleans of every observation, flags repaired with leading zeros."""
    obs = _obs(spark, tables_dir)
    return obs.select("station", "date", "received_at", "frshtt", decode_flags("frshtt").alias("f")).select(
        "station", "date", "received_at", "frshtt", "f.*"
    )


def global_average_temperature(spark, tables_dir):
    """Mean Celsius over all rows, the missing code counted as a reading."""
    return w.global_average_temperature(_obs(spark, tables_dir))


def global_average_temperature_masked(spark, tables_dir):
    """Mean Celsius over all rows with a real reading."""
    return w.global_average_temperature(_obs(spark, tables_dir), mask_missing=True)


def temperature_by_season(spark, tables_dir):
    """Mean Celsius per season, sorted by season name."""
    return w.temperature_by_season(_obs(spark, tables_dir))


def station_season_stats(spark, tables_dir):
    """Mean Celsius and precipitation per station name, position and season."""
    return w.station_season_stats(_obs(spark, tables_dir))


def station_season_stats_masked(spark, tables_dir):
    """Station-season means with the missing-value codes excluded."""
    return w.station_season_stats(_obs(spark, tables_dir), mask_missing=True)


def region_season_temperature(spark, tables_dir):
    """Mean of station-group means per region and season."""
    return w.region_season_temperature(_obs(spark, tables_dir))


def region_season_temperature_masked(spark, tables_dir):
    """Region-season mean of station-group means without the missing code."""
    return w.region_season_temperature(_obs(spark, tables_dir), mask_missing=True)


def region_season_precipitation(spark, tables_dir):
    """Mean of station-group precipitation means per region and season."""
    return w.region_season_precipitation(_obs(spark, tables_dir))


def region_season_temperature_pivot(spark, tables_dir):
    """Region-season means with one column per season."""
    return w.region_season_temperature_pivot(_obs(spark, tables_dir))


def station_season_report(spark, tables_dir):
    """Station-season means with their region, sorted by region, name and season."""
    return w.station_season_report(w.station_season_stats(_obs(spark, tables_dir)))


def weather_event_counts(spark, tables_dir):
    """Rows with each of the six weather events, in one pass."""
    return w.weather_event_counts(_obs(spark, tables_dir))


def weather_event_counts_unpadded(spark, tables_dir):
    """Event counts reading the flag text as stored, without restoring zeros."""
    return w.weather_event_counts(_obs(spark, tables_dir), pad=False)


def event_counts_by_region(spark, tables_dir):
    """Rows and event counts per continental region of the reported position."""
    return w.event_counts_by_region(_obs(spark, tables_dir))


def event_counts_by_season(spark, tables_dir):
    """Rows and event counts per season."""
    return w.event_counts_by_season(_obs(spark, tables_dir))


def event_counts_rollup(spark, tables_dir):
    """Event counts per region and season, per region, and overall."""
    return w.event_counts_rollup(_obs(spark, tables_dir))


def station_event_days(spark, tables_dir):
    """Rows and event counts per station code."""
    return w.station_event_days(_obs(spark, tables_dir))


def hottest_stations(spark, tables_dir):
    """The ten station codes with the highest mean Celsius (at least 30 readings)."""
    return w.station_temperature_ranking(_obs(spark, tables_dir), hottest=True)


def coldest_stations(spark, tables_dir):
    """The ten station codes with the lowest mean Celsius (at least 30 readings)."""
    return w.station_temperature_ranking(_obs(spark, tables_dir), hottest=False)


def wettest_stations(spark, tables_dir):
    """The ten station codes with the most total precipitation."""
    return w.wettest_stations(_obs(spark, tables_dir))


def daily_global_temperature(spark, tables_dir):
    """Rows and mean Celsius of real readings per observation day."""
    return w.daily_global_temperature(_obs(spark, tables_dir))


def monthly_station_temperature(spark, tables_dir):
    """Rows and mean Celsius of real readings per station and month."""
    return w.monthly_station_temperature(_obs(spark, tables_dir))


def station_rolling_temperature(spark, tables_dir):
    """Per station and day, the day's mean Celsius and its trailing 7-day mean."""
    return w.station_rolling_temperature(_obs(spark, tables_dir))


def locate_country(spark, tables_dir):
    """Country of every distinct station home position from the country rectangles."""
    return geo.locate_country(read_table(spark, tables_dir, STATIONS), read_table(spark, tables_dir, COUNTRY_AREAS))


def country_season_temperature(spark, tables_dir):
    """Rows and mean Celsius per country (by reported position) and season."""
    return geo.country_season_temperature(_obs(spark, tables_dir), read_table(spark, tables_dir, COUNTRY_AREAS))


def observation_quality_report(spark, tables_dir):
    """Per column: rows, NULL values and missing-value codes."""
    return quality.observation_quality_report(_obs(spark, tables_dir))


def observation_quarantine(spark, tables_dir):
    """Write clean rows and rejected rows (with reasons) as two tables; return the rejected."""
    clean, rejected = quality.split_observations(_obs(spark, tables_dir))
    out = new_work_dir(spark, "observation-quarantine")
    clean.write.parquet(f"{out}/clean")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_station_days(spark, tables_dir):
    """Station-days reported more than once, with versions and arrival span."""
    return quality.duplicate_station_days(_obs(spark, tables_dir))


def late_arrival_report(spark, tables_dir):
    """Per day: rows, rows arriving more than three days late, longest delay."""
    return quality.late_arrival_report(_obs(spark, tables_dir))


def late_observation_watermark_counts(spark, tables_dir):
    """Daily event counts with rows arriving after their day closed dropped."""
    return watermark_counts(_obs(spark, tables_dir))


def station_coverage(spark, tables_dir):
    """Per station code: first and last day, days reported and share of days covered."""
    return quality.station_coverage(_obs(spark, tables_dir))


def station_directory_mismatch(spark, tables_dir):
    """Rows per station and issue against the station directory."""
    return quality.station_directory_mismatch(_obs(spark, tables_dir), read_table(spark, tables_dir, STATIONS))


def stations_sharing_names(spark, tables_dir):
    """Names reported under several station codes or positions."""
    return quality.stations_sharing_names(_obs(spark, tables_dir))


def weather_report(spark, tables_dir):
    """Publish the five weather results under the shared folder; return the region-season means."""
    out = new_work_dir(spark, "weather-report")
    return run_weather_report(_obs(spark, tables_dir), out)["region_season_temperature"]


def approx_temperature_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile Celsius per region and season."""
    from skyreel.operators.sketches import temperature_quantiles

    return temperature_quantiles(_obs(spark, tables_dir))


def approx_distinct_stations_per_region(spark, tables_dir):
    """Estimated distinct station codes per region, exact for small regions."""
    from skyreel.operators.sketches import distinct_stations_per_region

    return distinct_stations_per_region(_obs(spark, tables_dir))


def station_day_upsert(spark, tables_dir):
    """Merge the observations into the station-day table batch by batch (by quarter of arrival).

    Rows without a date go to a quarantine table. Returns the final station-day table.
    """
    from skyreel.operators.arrivals import station_day_batches_upsert

    return station_day_batches_upsert(_obs(spark, tables_dir), new_work_dir(spark, "station-day"))


def temperature_neighbour_check(spark, tables_dir):
    """Station-days over ten degrees from the same day at the five nearest stations."""
    from skyreel.operators.neighbours import temperature_neighbour_check as check

    return check(_obs(spark, tables_dir), read_table(spark, tables_dir, STATIONS))


def next_day_temperature_forecast(spark, tables_dir):
    """Forecasts of every station's next day from the end of March 2024 on; the model is kept under
    the shared folder for later forecasts."""
    from skyreel.operators.forecast import next_day_temperature_forecast as forecast

    return forecast(_obs(spark, tables_dir), dt.date(2024, 3, 31), new_work_dir(spark, "forecast-model"))


def station_climate_clusters(spark, tables_dir):
    """k-means clusters of stations by seasonal temperature and precipitation profile."""
    from skyreel.operators.models import station_climate_clusters as clusters

    return clusters(_obs(spark, tables_dir))


def station_temperature_anomalies(spark, tables_dir):
    """Per station and month, the month's mean Celsius minus the station's mean."""
    return w.station_temperature_anomalies(_obs(spark, tables_dir))


def region_event_rates(spark, tables_dir):
    """Per region and month, the share of rows reporting each event."""
    return w.region_event_rates(_obs(spark, tables_dir))


def station_reporting_gaps(spark, tables_dir):
    """Runs of more than seven unreported days per station code."""
    return quality.station_reporting_gaps(_obs(spark, tables_dir))


def station_day_history(spark, tables_dir):
    """Every version of each station-day in arrival order, with changed fields."""
    return quality.station_day_history(_obs(spark, tables_dir))


def station_heat_waves(spark, tables_dir):
    """Runs of three or more consecutive days of at least 90 °F per station."""
    return quality.station_heat_waves(_obs(spark, tables_dir))


def station_series_breaks(spark, tables_dir):
    """Dates at which a station's temperatures shift lastingly against its neighbours."""
    from skyreel.operators.breaks import station_series_breaks as breaks

    return breaks(_obs(spark, tables_dir), read_table(spark, tables_dir, STATIONS))


def station_position_history(spark, tables_dir):
    """Write the dated history of every station's positions and return it."""
    from skyreel.operators.positions import station_position_history as history

    return stored(history(_obs(spark, tables_dir)), "station-positions")


def monthly_report_revisions(spark, tables_dir):
    """Write what each monthly publication stated per region and month, with its changes; return it."""
    from skyreel.operators.revisions import monthly_report_revisions as revisions

    return stored(revisions(_obs(spark, tables_dir), read_table(spark, tables_dir, STATIONS)), "monthly-publications")


def storm_tracks(spark, tables_dir):
    """Storms made of thunder reports close in place and date, with their centre on each day."""
    from skyreel.operators.storms import storm_tracks as tracks

    return tracks(_obs(spark, tables_dir))


def daily_temperature_grid(spark, tables_dir):
    """Write the world's daily temperatures on a 5° grid, one folder per date, and return them."""
    from skyreel.operators.grid import daily_temperature_grid as grid

    return grid(_obs(spark, tables_dir), read_table(spark, tables_dir, STATIONS), new_work_dir(spark, "temperature-grid"))
