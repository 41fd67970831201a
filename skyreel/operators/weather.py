"""Temperature, precipitation and weather-event analyses over daily station summaries.

Input is an observations DataFrame with at least the columns each function reads:
``station``, ``date``, ``name``, ``latitude``, ``longitude``, ``temp``, ``prcp``, ``frshtt``.
Temperatures are degrees Fahrenheit as received; results are in Celsius.

By default the missing-value codes (9999.9 for temperature, 99.99 for precipitation) count as
readings, which reproduces the historical report; pass ``mask_missing=True`` to exclude them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.geo import REGION_BOXES, UNKNOWN_REGION, region_of_coordinates
from skyreel.functions.weather import (
    EVENT_NAMES,
    MISSING_PRCP,
    MISSING_TEMP,
    SEASONS,
    event_flag,
    fahrenheit_to_celsius,
    masked,
    observation_month,
    season_of_month,
)

REQUIRED_COLUMNS = ("station", "date", "name", "latitude", "longitude", "temp", "prcp", "frshtt")


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    """Raise ValueError naming every required column the input lacks."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"observations lack required columns: {', '.join(missing)}")


def _temp(mask_missing: bool) -> Column:
    return masked("temp", MISSING_TEMP) if mask_missing else F.col("temp")


def _prcp(mask_missing: bool) -> Column:
    return masked("prcp", MISSING_PRCP) if mask_missing else F.col("prcp")


def celsius(mask_missing: bool = False) -> Column:
    """Celsius of the ``temp`` column; with ``mask_missing`` the code 9999.9 gives NULL."""
    return fahrenheit_to_celsius(_temp(mask_missing))


def season() -> Column:
    """Season of the ``date`` column (Unknown when the date is NULL)."""
    return season_of_month(observation_month("date"))


def enrich_observations(observations: DataFrame) -> DataFrame:
    """Every row and column as stored plus ``TEMP_Celsius``, ``Month`` and ``Season``."""
    month = observation_month("date")
    return observations.withColumns(
        {
            "TEMP_Celsius": fahrenheit_to_celsius("temp"),
            "Month": month,
            "Season": season_of_month(month),
        }
    )


def global_average_temperature(observations: DataFrame, mask_missing: bool = False) -> DataFrame:
    """One row: mean Celsius temperature over all rows with a temperature, unweighted."""
    return observations.agg(F.avg(celsius(mask_missing)).alias("Global_Avg_Temp_Celsius"))


def temperature_by_season(observations: DataFrame, mask_missing: bool = False) -> DataFrame:
    """Mean Celsius temperature per season, sorted by season name."""
    return (
        observations.groupBy(season().alias("Season"))
        .agg(F.avg(celsius(mask_missing)).alias("Average_Temp_Celsius"))
        .orderBy("Season")
    )


STATION_GROUP = ("NAME", "Latitude", "Longitude", "Season")


def station_season_stats(observations: DataFrame, mask_missing: bool = False) -> DataFrame:
    """Mean Celsius temperature and mean precipitation per (name, latitude, longitude, season).

    A station is its reported name and position, not its code: the catch-all code splits by
    name and position, and codes sharing both merge. NULL is a value of each key.
    """
    return observations.groupBy(
        F.col("name").alias("NAME"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        season().alias("Season"),
    ).agg(
        F.avg(celsius(mask_missing)).alias("Avg_Temp_Celsius"),
        F.avg(_prcp(mask_missing)).alias("Avg_Precipitation"),
    )


def with_region(
    stats: DataFrame, boxes=REGION_BOXES, drop_coordinates: bool = False, unknown: str = UNKNOWN_REGION
) -> DataFrame:
    """Add ``Region`` from ``Latitude`` and ``Longitude``; optionally drop the coordinates."""
    out = stats.withColumn("Region", region_of_coordinates("Latitude", "Longitude", boxes, unknown))
    return out.drop("Latitude", "Longitude") if drop_coordinates else out


def in_report_order(report: DataFrame) -> DataFrame:
    """Sorted by region, name and season, then by the two means; NULLs first."""
    order = ("Region", "NAME", "Season", "Avg_Temp_Celsius", "Avg_Precipitation")
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def station_season_report(
    stats: DataFrame, limit: int | None = None, boxes=REGION_BOXES, unknown: str = UNKNOWN_REGION
) -> DataFrame:
    """Station-season means with their region, sorted by region, name and season (NULLs first).

    ``stats`` is the output of :func:`station_season_stats`. Ties are broken by the two means.
    """
    out = with_region(stats, boxes, drop_coordinates=True, unknown=unknown).select(
        "NAME", "Season", "Avg_Temp_Celsius", "Avg_Precipitation", "Region"
    )
    out = in_report_order(out)
    return out.limit(limit) if limit is not None else out


def region_season_mean(
    stats: DataFrame, value: str, boxes=REGION_BOXES, unknown: str = UNKNOWN_REGION
) -> DataFrame:
    """Plain mean of the station-group means ``value`` per region and season.

    Each station group weighs equally, whatever its number of days.
    """
    return with_region(stats, boxes, unknown=unknown).groupBy("Region", "Season").agg(F.avg(value).alias(value))


def _by_region_season(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("Region").asc_nulls_first(), F.col("Season").asc_nulls_first())


def region_season_temperature(observations: DataFrame, mask_missing: bool = False, boxes=REGION_BOXES) -> DataFrame:
    """Mean temperature per region and season, as the mean of station-group means, sorted."""
    stats = station_season_stats(observations, mask_missing)
    return _by_region_season(region_season_mean(stats, "Avg_Temp_Celsius", boxes))


def region_season_precipitation(observations: DataFrame, mask_missing: bool = False, boxes=REGION_BOXES) -> DataFrame:
    """Mean precipitation per region and season, as the mean of station-group means."""
    stats = station_season_stats(observations, mask_missing)
    return _by_region_season(region_season_mean(stats, "Avg_Precipitation", boxes))


def region_season_temperature_pivot(observations: DataFrame, mask_missing: bool = False) -> DataFrame:
    """Region-season means laid out wide: one row per region, one column per season."""
    long = region_season_mean(station_season_stats(observations, mask_missing), "Avg_Temp_Celsius")
    return (
        long.groupBy("Region")
        .pivot("Season", list(SEASONS))
        .agg(F.first("Avg_Temp_Celsius"))
        .select("Region", *SEASONS)
    )


def _event_sums(pad: bool = True) -> list[Column]:
    return [
        F.sum(F.when(event_flag("frshtt", i + 1, pad), 1).otherwise(0)).alias(n)
        for i, n in enumerate(EVENT_NAMES)
    ]


def weather_event_counts(observations: DataFrame, pad: bool = True) -> DataFrame:
    """One row: number of rows with each of the six events, counted in one pass.

    A day counts under every event it reports; NULL flags count as none; empty input gives a row
    of NULLs. With ``pad=False`` the flag text is read as stored, so a flag that lost its leading
    zeros shifts to earlier events.
    """
    return observations.agg(*_event_sums(pad))


def event_counts_by(observations: DataFrame, *keys: Column) -> DataFrame:
    """Row count and the six event counts per group of ``keys``."""
    return observations.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *_event_sums())


def event_counts_by_region(observations: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """Rows and event counts per continental region of each row's reported position."""
    return event_counts_by(observations, region_of_coordinates("latitude", "longitude", boxes).alias("Region"))


def event_counts_by_season(observations: DataFrame) -> DataFrame:
    """Rows and event counts per season."""
    return event_counts_by(observations, season().alias("Season"))


def event_counts_rollup(observations: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """Event counts per (region, season), per region, and overall.

    Rows are first counted per region and season; only those few counts are rolled up.
    ``level`` tells the three apart, so a NULL region (no coordinates) is not confused with a
    subtotal.
    """
    region = region_of_coordinates("latitude", "longitude", boxes).alias("Region")
    counted = event_counts_by(observations, region, season().alias("Season"))
    agg = counted.rollup("Region", "Season").agg(
        F.grouping_id().alias("_gid"), *[F.sum(c).alias(c) for c in ("rows", *EVENT_NAMES)]
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("region_season"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "Region", "Season", "rows", *EVENT_NAMES)


def station_event_days(observations: DataFrame) -> DataFrame:
    """Per station code: number of rows and of rows with each event."""
    return event_counts_by(observations, F.col("station"))


def _counted_temperature(observations: DataFrame) -> DataFrame:
    """Rows with a real temperature reading (not NULL, not the missing code)."""
    return observations.where(F.col("temp").isNotNull() & (F.col("temp") != F.lit(MISSING_TEMP)))


def station_day_temperature(observations: DataFrame) -> DataFrame:
    """Mean Celsius of real readings per station code and day: station, date, value_c."""
    dated = _counted_temperature(observations).where(F.col("date").isNotNull())
    return dated.groupBy("station", "date").agg(F.avg(fahrenheit_to_celsius("temp")).alias("value_c"))


def station_temperature_ranking(
    observations: DataFrame, k: int = 10, hottest: bool = True, min_rows: int = 30
) -> DataFrame:
    """The ``k`` station codes with the highest (or lowest) mean Celsius temperature.

    Only codes with at least ``min_rows`` real readings take part; ties go to the lower code.
    """
    stats = (
        _counted_temperature(observations)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(fahrenheit_to_celsius("temp")).alias("Avg_Temp_Celsius"))
        .where(F.col("rows") >= min_rows)
    )
    order = F.col("Avg_Temp_Celsius").desc() if hottest else F.col("Avg_Temp_Celsius").asc()
    return stats.orderBy(order, F.col("station").asc()).limit(k)


def wettest_stations(observations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` station codes with the most total precipitation over real readings."""
    return (
        observations.where(F.col("prcp").isNotNull() & (F.col("prcp") != F.lit(MISSING_PRCP)))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("prcp").alias("total_prcp"))
        .orderBy(F.col("total_prcp").desc(), F.col("station").asc())
        .limit(k)
    )


def daily_global_temperature(observations: DataFrame) -> DataFrame:
    """Per observation day: number of rows and mean Celsius temperature of real readings."""
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(celsius(True)).alias("Avg_Temp_Celsius"))
    )


def monthly_station_temperature(observations: DataFrame) -> DataFrame:
    """Per station code and calendar month (yyyy-MM): rows and mean Celsius of real readings."""
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("station", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(celsius(True)).alias("Avg_Temp_Celsius"))
    )


def station_rolling_temperature(observations: DataFrame, days: int = 7) -> DataFrame:
    """Per station and day: the day's mean Celsius and the trailing ``days``-day mean of day means.

    Days are aggregated first, so the window sorts one row per station-day, never raw rows;
    missing days are skipped, not filled.
    """
    daily = (
        observations.where(F.col("date").isNotNull())
        .groupBy("station", "date")
        .agg(F.avg(celsius(True)).alias("day_mean"))
    )
    w = Window.partitionBy("station").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7d_mean", F.avg("day_mean").over(w))


# ---------------------------------------------------------------------------------------------
# Shared one-pass aggregate for the weather report.


def station_season_groups(enriched: DataFrame, mask_missing: bool = False) -> DataFrame:
    """Sums and counts per station group and season, from which every report table derives.

    ``enriched`` is the output of :func:`enrich_observations`. One scan and one shuffle yields
    temperature and precipitation sums and counts and the six event counts per (name,
    latitude, longitude, season); the result is as large as the number of station groups, not
    the number of days, and map-side partial aggregation keeps a hot station from skewing it.
    """
    t = fahrenheit_to_celsius(masked("temp", MISSING_TEMP)) if mask_missing else F.col("TEMP_Celsius")
    p = _prcp(mask_missing)
    return enriched.groupBy(
        F.col("name").alias("NAME"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        F.col("Season"),
    ).agg(
        F.sum(t).alias("temp_sum"),
        F.count(t).alias("temp_n"),
        F.sum(p).alias("prcp_sum"),
        F.count(p).alias("prcp_n"),
        F.count(F.lit(1)).alias("rows"),
        *_event_sums(),
    )


def _ratio(s: Column, n: Column) -> Column:
    return F.when(n > 0, s / n)


def stats_from_groups(groups: DataFrame) -> DataFrame:
    """:func:`station_season_stats` from :func:`station_season_groups`."""
    return groups.select(
        *STATION_GROUP,
        _ratio(F.col("temp_sum"), F.col("temp_n")).alias("Avg_Temp_Celsius"),
        _ratio(F.col("prcp_sum"), F.col("prcp_n")).alias("Avg_Precipitation"),
    )


def global_average_from_groups(groups: DataFrame) -> DataFrame:
    """:func:`global_average_temperature` from :func:`station_season_groups`."""
    return groups.agg(_ratio(F.sum("temp_sum"), F.sum("temp_n")).alias("Global_Avg_Temp_Celsius"))


def season_average_from_groups(groups: DataFrame) -> DataFrame:
    """:func:`temperature_by_season` from :func:`station_season_groups`."""
    return (
        groups.groupBy("Season")
        .agg(_ratio(F.sum("temp_sum"), F.sum("temp_n")).alias("Average_Temp_Celsius"))
        .orderBy("Season")
    )


def event_counts_from_groups(groups: DataFrame) -> DataFrame:
    """:func:`weather_event_counts` from :func:`station_season_groups`."""
    return groups.agg(*[F.sum(n).alias(n) for n in EVENT_NAMES])


def station_temperature_anomalies(observations: DataFrame) -> DataFrame:
    """Per station code and month (yyyy-MM): mean Celsius of real readings, the station's mean
    over all its real readings, and their difference (the month's anomaly).

    Months are aggregated first; the station mean is taken over the monthly sums, so the
    per-station window sees one row per month, not per day. Undated readings count in the
    station mean alone.
    """
    t = celsius(True)
    monthly = (
        observations.where(t.isNotNull())
        .groupBy("station", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(t).alias("_s"))
    )
    per_station = Window.partitionBy("station")
    station_mean = F.sum("_s").over(per_station) / F.sum("rows").over(per_station)
    return monthly.select(
        "station",
        "month",
        "rows",
        (F.col("_s") / F.col("rows")).alias("month_mean"),
        station_mean.alias("station_mean"),
    ).where(F.col("month").isNotNull()).withColumn("anomaly", F.col("month_mean") - F.col("station_mean"))


def region_event_rates(observations: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """Per region and month (yyyy-MM) of dated rows: rows and the share of rows with each event."""
    counts = event_counts_by(
        observations.where(F.col("date").isNotNull()),
        region_of_coordinates("latitude", "longitude", boxes).alias("Region"),
        F.date_format("date", "yyyy-MM").alias("month"),
    )
    rates = [(F.col(n) / F.col("rows")).alias(f"{n}_rate") for n in EVENT_NAMES]
    return counts.select("Region", "month", "rows", *rates)
