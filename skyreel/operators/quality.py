"""Data-quality checks over observations: nulls and missing codes, invalid rows, duplicates,
late arrivals, station coverage and agreement with the station directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.weather import MISSING_CODES, MISSING_TEMP, fahrenheit_to_celsius, masked
from skyreel.sources.tables import stored

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def observation_quality_report(observations: DataFrame) -> DataFrame:
    """One row per column: table rows, NULL values and values equal to the column's missing code.

    All columns are measured in a single aggregation pass, then turned into rows.
    """
    cols = observations.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        code = MISSING_CODES.get(c)
        miss = F.count(F.when(F.col(c) == F.lit(code), 1)) if code is not None else F.lit(0).cast("bigint")
        aggs.append(miss.alias(f"_m{i}"))
    wide = observations.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_m{i}").alias("missing_codes")
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.col("_rows").alias("rows"), F.explode(rows).alias("r")).select(
        "r.column_name", "rows", "r.nulls", "r.missing_codes"
    )


OBSERVATION_CHECKS = ("no_date", "bad_station", "no_position", "bad_position", "bad_flags")


def observation_checks(observations: DataFrame) -> DataFrame:
    """Every observation row plus ``reason``: its failed checks joined by ',' ('' when clean)."""
    lat, lon, flags = F.col("latitude"), F.col("longitude"), F.col("frshtt")
    fails = [
        F.when(F.col("date").isNull(), F.lit("no_date")),
        F.when(F.col("station").isNull() | ~F.col("station").rlike(r"^[0-9]{11}\z"), F.lit("bad_station")),
        F.when(lat.isNull() | lon.isNull(), F.lit("no_position")),
        F.when(
            (lat.isNotNull() & ~lat.between(-90.0, 90.0)) | (lon.isNotNull() & ~lon.between(-180.0, 180.0)),
            F.lit("bad_position"),
        ),
        F.when(flags.isNull() | ~flags.rlike(r"^[01]{1,6}\z"), F.lit("bad_flags")),
    ]
    return observations.withColumn("reason", F.concat_ws(",", *fails))


def split_observations(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with all columns, failing rows as station, date, received_at, frshtt, reason)."""
    checked = observation_checks(observations)
    clean = checked.where(F.col("reason") == "").drop("reason")
    rejected = checked.where(F.col("reason") != "").select("station", "date", "received_at", "frshtt", "reason")
    return clean, rejected


def duplicate_station_days(observations: DataFrame) -> DataFrame:
    """Station-days with more than one row: rows, distinct versions, first and last arrival.

    Rows per station-day are counted first (two small key columns, combined map-side); only the
    rows of repeated station-days are then grouped by their full contents to count versions,
    so the wide shuffle carries the repeated days, not the table.
    """
    dated = observations.where(F.col("date").isNotNull())
    repeated = (
        dated.groupBy("station", "date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    candidates = dated.join(stored(repeated, "repeated-days"), ["station", "date"], "left_semi")
    versions = candidates.groupBy(*dated.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("station", "date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def lag_micros():
    """Microseconds from the start of the observation day (00:00 UTC) to the row's arrival."""
    return F.unix_micros(F.col("received_at")) - F.unix_date(F.col("date")).cast("bigint") * MICROS_PER_DAY




def late_arrival_report(observations: DataFrame, late_days: int = 3) -> DataFrame:
    """Per observation day: rows, rows arriving more than ``late_days`` after the day began,
    and the longest delay in whole days."""
    lag = lag_micros()
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag > late_days * MICROS_PER_DAY, 1)).alias("late_rows"),
            F.floor(F.max(lag) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"),
        )
    )


def station_coverage(observations: DataFrame) -> DataFrame:
    """Per station code: rows, first and last dated day, distinct days and share of days covered.

    Rows are reduced to one per station-day before the per-station aggregation, which keeps the
    catch-all code (many rows a day) from dominating the distinct count.
    """
    per_day = observations.groupBy("station", "date").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_day.groupBy("station").agg(
        F.sum("_n").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return agg.select(
        "station",
        "rows",
        "first_date",
        "last_date",
        F.when(F.col("first_date").isNotNull(), F.col("days")).alias("days"),
        (F.col("days") / span).alias("coverage"),
    )


DIRECTORY_ISSUES = ("unknown_station", "name_differs", "outside_record")


def _normalised(name):
    return F.lower(F.trim(name))


def station_directory_mismatch(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows per (station, issue): unknown codes, names disagreeing with the directory (trimmed,
    case-insensitive), and days outside the period of record.

    Rows are first counted per station, name and day, so the busiest station codes meet the
    directory as counts."""
    directory = stations.select(
        "station",
        F.lit(True).alias("_known"),
        F.col("name").alias("_dir_name"),
        "begin_date",
        "end_date",
    )
    counted = observations.groupBy("station", "name", "date").agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(directory, "station", "left")
    per_station = joined.groupBy("station").agg(
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).alias("unknown_station"),
        F.sum(
            F.when(
                F.col("name").isNotNull()
                & F.col("_dir_name").isNotNull()
                & (_normalised(F.col("name")) != _normalised(F.col("_dir_name"))),
                F.col("_n"),
            ).otherwise(0)
        ).alias("name_differs"),
        F.sum(
            F.when((F.col("date") < F.col("begin_date")) | (F.col("date") > F.col("end_date")), F.col("_n")).otherwise(0)
        ).alias("outside_record"),
    )
    issues = F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).alias("rows")) for i in DIRECTORY_ISSUES])
    return (
        per_station.select("station", F.explode(issues).alias("x"))
        .select("station", "x.issue", "x.rows")
        .where(F.col("rows") > 0)
    )


def stations_sharing_names(observations: DataFrame) -> DataFrame:
    """Names reported under more than one station code or at more than one position."""
    per_use = (
        observations.where(F.col("name").isNotNull())
        .groupBy("name", "station", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_use.groupBy("name")
        .agg(
            F.countDistinct("station").alias("codes"),
            F.countDistinct(F.struct("latitude", "longitude")).alias("positions"),
            F.sum("_n").alias("rows"),
        )
        .where((F.col("codes") > 1) | (F.col("positions") > 1))
    )


def station_reporting_gaps(observations: DataFrame, min_days: int = 7) -> DataFrame:
    """Per station code, each run of more than ``min_days`` consecutive unreported days between
    its first and last report: first and last missing day and the run's length.

    Rows are reduced to distinct reported days first, so the per-station window sorts at most
    one row per day.
    """
    days = observations.where(F.col("date").isNotNull()).select("station", "date").distinct()
    previous = F.lag("date").over(Window.partitionBy("station").orderBy("date"))
    gaps = days.withColumn("_prev", previous).where(F.col("_prev").isNotNull())
    missing = F.datediff("date", "_prev") - 1
    return gaps.where(missing > min_days).select(
        "station",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        missing.cast("bigint").alias("missing_days"),
    )


# One code stands for all unidentified ships, buoys and platforms.
CATCH_ALL_STATION = "99999999999"


def station_day_history(observations: DataFrame) -> DataFrame:
    """Every distinct version of each reported station-day in arrival order, with the fields
    that differ from the previous version.

    Under the catch-all code a day's rows come from many platforms, so there a history is kept per
    name and position as well. Exact copies are collapsed first; the window then orders the few
    versions of one place's day. ``changed`` lists the columns whose value differs from the
    previous version (NULL and a value differ; two NULLs do not); it is empty for the first one.
    """
    key = ["station", "date"]
    dated = observations.where(F.col("date").isNotNull())
    fields = [c for c in dated.columns if c not in (*key, "received_at")]
    versions = dated.groupBy(*dated.columns).agg(F.count(F.lit(1)).alias("copies"))
    platform = F.when(F.col("station") == CATCH_ALL_STATION, F.struct("name", "latitude", "longitude"))
    w = Window.partitionBy(*key, platform).orderBy(*[F.col(c).asc_nulls_first() for c in ["received_at", *fields]])
    first = F.row_number().over(w) == 1
    changes = [F.when(~first & ~F.col(f).eqNullSafe(F.lag(f).over(w)), F.lit(f)) for f in fields]
    return versions.select(
        *key,
        F.row_number().over(w).cast("int").alias("version"),
        "received_at",
        "copies",
        *fields,
        F.concat_ws(",", *changes).alias("changed"),
    )


def station_heat_waves(observations: DataFrame, least_days: int = 3, hot_f: float = 90.0) -> DataFrame:
    """Per station code, each run of at least ``least_days`` consecutive days whose highest
    ``max_temp`` reached ``hot_f`` °F: first and last day, length and peak in °C.

    Days without a real maximum end a run. The catch-all code is no single place and is left out.
    Rows are reduced to one per station and day before the window orders them.
    """
    highest = F.max(masked("max_temp", MISSING_TEMP))
    hot = (
        observations.where(F.col("date").isNotNull() & (F.col("station") != CATCH_ALL_STATION))
        .groupBy("station", "date")
        .agg(highest.alias("highest"))
        .where(F.col("highest") >= hot_f)
    )
    # Within a run, the day less its number among the station's hot days stays the same.
    number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    return (
        hot.withColumn("run", F.date_sub("date", number))
        .groupBy("station", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            fahrenheit_to_celsius(F.max("highest")).alias("peak_temp_c"),
        )
        .where(F.col("days") >= least_days)
        .drop("run")
    )
