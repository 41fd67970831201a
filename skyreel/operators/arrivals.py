"""Arrival-order analyses: event-time watermarks over the arrival stream, and the current
station-day table merged from arriving batches."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.weather import EVENT_NAMES, event_flag
from skyreel.sources.keyed import merge_latest_into_partitioned_table, read_partitioned_table

STATION_DAY_KEY = ("station", "date")


def first_arrivals(observations: DataFrame) -> DataFrame:
    """Per observation day: the earliest arrival of any row dated that day."""
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.min("received_at").alias("first_seen"))
    )


def closing_times(first_seen: DataFrame, delay_days: int = 3) -> DataFrame:
    """Per day ``d``: ``closes_at``, the first arrival of any day after ``d + delay_days``.

    Once a row of a day more than ``delay_days`` later has arrived, the watermark has passed
    ``d`` and later rows of ``d`` are late. The input has one row per distinct day, so the
    window runs over days, not observations.
    """
    later = Window.orderBy(F.unix_date("date")).rangeBetween(delay_days + 1, Window.unboundedFollowing)
    return first_seen.select("date", F.min("first_seen").over(later).alias("closes_at"))


def day_closing_times(observations: DataFrame, delay_days: int = 3) -> DataFrame:
    """:func:`closing_times` of the observations' own first arrivals."""
    return closing_times(first_arrivals(observations), delay_days)


def drop_late(observations: DataFrame, closes: DataFrame) -> DataFrame:
    """Dated rows that arrived no later than their day's closing time (bounded per-day table,
    broadcast)."""
    dated = observations.where(F.col("date").isNotNull())
    joined = dated.join(F.broadcast(closes), "date", "left")
    return joined.where(F.col("closes_at").isNull() | (F.col("received_at") <= F.col("closes_at"))).drop(
        "closes_at"
    )


def daily_event_counts(on_time: DataFrame) -> DataFrame:
    """Per day: rows and rows with each weather event."""
    return on_time.groupBy("date").agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.sum(F.when(event_flag("frshtt", i + 1), 1).otherwise(0)).alias(n) for i, n in enumerate(EVENT_NAMES)],
    )


def on_time_observations(observations: DataFrame, delay_days: int = 3) -> DataFrame:
    """Dated rows that arrived before their day closed; late rows are dropped, never reopened.

    A row is late when, among rows that arrived strictly earlier, one is dated more than
    ``delay_days`` after it.
    """
    return drop_late(observations, day_closing_times(observations, delay_days))


def late_observation_watermark_counts(observations: DataFrame, delay_days: int = 3) -> DataFrame:
    """Per day: on-time rows and on-time rows with each weather event."""
    return daily_event_counts(on_time_observations(observations, delay_days))


def arrival_period(received_at: str = "received_at", unit: str = "quarter"):
    """First day (UTC) of the month or quarter a row arrived in."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(received_at)) / 86400).cast("int"))
    return F.trunc(day, unit)


def _midnight(day: dt.date):
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def station_day_batches_upsert(observations: DataFrame, output_dir: str, period: str = "quarter") -> DataFrame:
    """Merge observations, batch by quarter (or ``period``) of arrival, into a station-day table.

    Rows without a date are written to ``<output_dir>/quarantine``. The station-day table at
    ``<output_dir>/station_day`` is partitioned by month of date and keeps, per station and day,
    the row that arrived last; each batch rewrites only the months it touches. Because the
    merge keeps the latest row whether stored or new, batches may come in any order. Rows without
    an arrival time are a batch of their own, the first, and give way to any row that has one.
    """
    spark = observations.sparkSession
    observations.where(F.col("date").isNull()).write.parquet(f"{output_dir}/quarantine")
    dated = observations.where(F.col("date").isNotNull()).withColumn("_batch", arrival_period(unit=period))
    # The (arrival period, month of date) pairs: a short list of labels, not data.
    pairs = dated.select("_batch", date_month().alias("_month")).distinct().collect()
    months: dict = {}
    for batch, month in pairs:
        months.setdefault(batch, []).append(month)
    table = f"{output_dir}/station_day"
    starts = sorted(months, key=lambda batch: batch or dt.date.min)
    for number, (batch, following) in enumerate(zip(starts, [*starts[1:], None]), start=1):
        rows = observations.where(F.col("date").isNotNull())
        # Bounds on the arrival time itself let Parquet statistics skip other periods' files.
        if batch is None:
            rows = rows.where(F.col("received_at").isNull())
        else:
            rows = rows.where(F.col("received_at") >= _midnight(batch))
            if following is not None:
                rows = rows.where(F.col("received_at") < _midnight(following))
        merge_latest_into_partitioned_table(
            rows, table, STATION_DAY_KEY, "received_at", date_month(), version=number, touched=months[batch]
        )
    current = read_partitioned_table(spark, table)
    return observations.limit(0) if current is None else current.select(*observations.columns)


def date_month(date: str = "date"):
    """Month of the observation day as yyyy-MM, the station-day table's partition."""
    return F.date_format(F.col(date), "yyyy-MM")


ARCHIVED_VALUES = ("name", "latitude", "longitude", "temp", "prcp", "frshtt")


def backfill_station_days(archive: DataFrame, observations: DataFrame, output_dir: str) -> DataFrame:
    """Add archived station-days that were never received to the station-day table.

    A station-day counts as received if ``observations`` has any row for it, and never changes. Writes
    under ``output_dir``: ``set_aside`` (archive rows without station or date), ``added`` and
    ``completed``, the table of :func:`station_day_batches_upsert` with the added days. Returns the
    added days, one whole archive row each; a second run on the completed table adds none.
    """
    has_key = F.col("station").isNotNull() & F.col("date").isNotNull()
    archive.where(~has_key).write.parquet(f"{output_dir}/set_aside")
    archived = archive.where(has_key).groupBy(*STATION_DAY_KEY).agg(F.min(F.struct(*ARCHIVED_VALUES)).alias("row"))
    received = observations.select(*STATION_DAY_KEY).distinct()
    missing = archived.join(received, list(STATION_DAY_KEY), "leftanti").select(*STATION_DAY_KEY, "row.*")
    missing.write.parquet(f"{output_dir}/added")
    added = observations.sparkSession.read.parquet(f"{output_dir}/added")
    current = station_day_batches_upsert(observations, output_dir)
    current.unionByName(added, allowMissingColumns=True).write.parquet(f"{output_dir}/completed")
    return added
