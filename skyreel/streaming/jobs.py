"""Streaming versions of the event counts, rating counts, region-season means, station-day
ingest and incremental station-season statistics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyreel.functions.weather import EVENT_NAMES, event_flag, fahrenheit_to_celsius
from skyreel.operators import arrivals
from skyreel.operators import sessions as s
from skyreel.operators import weather as w
from skyreel.sources.keyed import (
    PERIOD,
    add_into_partitioned_table,
    merge_into_partitioned_table,
    merge_latest_into_partitioned_table,
    read_keyed_table,
    read_partitioned_table,
    write_snapshot,
)
from skyreel.streaming.silence import ALARM_SCHEMA, SILENCE, station_alarms

# Files taken per micro-batch; a bound on the work of one batch.
FILES_PER_BATCH = 64
# Running totals of station groups are stored in this many buckets; a batch rewrites those it touches.
# Most batches touch all of them; a large bucket is written by several tasks.
STATE_BUCKETS = 8


def state_bucket():
    """The bucket of a station group, by its name and position."""
    return F.concat(F.lit("b"), F.pmod(F.xxhash64("NAME", "Latitude", "Longitude"), F.lit(STATE_BUCKETS)))


@contextmanager
def read_once(batch: DataFrame):
    """A micro-batch that several steps read, computed once and released afterwards."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Parquet files arriving in ``folder`` (oldest first) as a stream of micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )


def drain(spark: SparkSession, writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available now, in bounded micro-batches, then stop.

    The query's state store gets ``state_partitions`` partitions (default: the cluster's
    default parallelism) rather than the session's shuffle setting. A streaming query runs on a
    copy of the session taken when it starts, so the setting is applied for the start only and
    the caller's session is left as it was; on a restart the checkpoint keeps the original count.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_version(df: DataFrame, table: str, batch_id: int) -> None:
    write_snapshot(df, table, batch_id + 1)


def _event_sums():
    return [F.sum(F.when(event_flag("frshtt", i + 1), 1).otherwise(0)).alias(n) for i, n in enumerate(EVENT_NAMES)]


def streaming_event_counts(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running counts of the six weather events; equals the batch counts once drained.

    The running totals live in Spark's checkpointed state; each micro-batch writes the
    complete one-row result as a new table version.
    """
    counts = stream.agg(*_event_sums())
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: _write_version(df, table, i))
    drain(stream.sparkSession, writer, checkpoint)
    return read_keyed_table(stream.sparkSession, table)


def streaming_movie_rating_counts(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running number of ratings with text per film; equals the batch counts once drained.

    The running counts live in Spark's checkpointed state, one entry per film; the result is
    bounded by the catalogue, so each micro-batch writes the complete counts as a new snapshot.
    """
    counts = stream.groupBy(F.col("movie_id").alias("movieId")).agg(F.count("rating").alias("rating_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: _write_version(df, table, i))
    drain(stream.sparkSession, writer, checkpoint)
    return read_keyed_table(stream.sparkSession, table)


def streaming_region_season_temperature(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Region-season mean of station-group means, kept current over the observation stream.

    Spark's state holds the running sum and count per station group and season; each batch
    emits the groups it changed (update mode) and merges them into ``<table>/groups``, a table
    of hash buckets in which a group's newest totals win, so a batch rewrites only the buckets
    it touched. The region means are then recomputed from the groups into
    ``<table>/regions``. A late row changes its group and so its region.
    """
    groups = stream.groupBy(
        F.col("name").alias("NAME"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        w.season().alias("Season"),
    ).agg(F.sum(fahrenheit_to_celsius("temp")).alias("temp_sum"), F.count("temp").alias("temp_n"))
    keys = list(w.STATION_GROUP)

    def apply(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        with read_once(df.withColumn("_batch", F.lit(batch_id))) as changed:
            merge_latest_into_partitioned_table(
                changed, f"{table}/groups", keys, "_batch", state_bucket(), version=batch_id + 1
            )
        current = read_partitioned_table(spark, f"{table}/groups")
        means = current.select(
            *keys, F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("Avg_Temp_Celsius")
        )
        _write_version(w.region_season_mean(means, "Avg_Temp_Celsius"), f"{table}/regions", batch_id)

    drain(stream.sparkSession, groups.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    result = read_keyed_table(stream.sparkSession, f"{table}/regions")
    return result.orderBy(F.col("Region").asc_nulls_first(), F.col("Season").asc_nulls_first())


def streaming_observation_ingest(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Ingest observations into the station-day table; rows without a date are quarantined.

    Each micro-batch merges its dated rows into ``<table>/station_day`` (partitioned by month
    of date, only touched months rewritten) keeping the latest arrival per station and day, and
    writes its undated rows to ``<table>/quarantine``. Both steps are idempotent, so a batch
    replayed after a restart changes nothing.
    """

    def apply(df: DataFrame, batch_id: int) -> None:
        with read_once(df):
            write_snapshot(df.where(F.col("date").isNull()), f"{table}/quarantine/batch={batch_id}", 1)
            dated = df.where(F.col("date").isNotNull())
            merge_latest_into_partitioned_table(
                dated, f"{table}/station_day", ["station", "date"], "received_at", F.date_format("date", "yyyy-MM"),
                version=batch_id + 1,
            )

    drain(stream.sparkSession, stream.writeStream.foreachBatch(apply), checkpoint)
    result = read_partitioned_table(stream.sparkSession, f"{table}/station_day")
    return result.select(*stream.columns)


def incremental_station_season_stats(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Station-season means maintained from running sums, never rereading earlier input.

    Each micro-batch reduces its rows to sums and counts per station group and season and adds
    them to the stored running sums (``<table>/sums``, in hash buckets, of which a batch rewrites
    only those it touched). The means are derived from the latest sums.
    """
    keys = list(w.STATION_GROUP)
    sums = ["temp_sum", "temp_n", "prcp_sum", "prcp_n"]

    def apply(df: DataFrame, batch_id: int) -> None:
        with read_once(w.station_season_groups(w.enrich_observations(df)).select(*keys, *sums)) as part:
            add_into_partitioned_table(part, f"{table}/sums", keys, sums, state_bucket(), version=batch_id + 1)

    drain(stream.sparkSession, stream.writeStream.foreachBatch(apply), checkpoint)
    stored = read_partitioned_table(stream.sparkSession, f"{table}/sums")
    return w.stats_from_groups(stored)


def streaming_watermark_counts(stream: DataFrame, table: str, checkpoint: str, delay_days: int = 3) -> DataFrame:
    """Daily event counts over the arrival stream, dropping rows that arrive after their day
    closed (a row of a day more than ``delay_days`` later arrived strictly earlier).

    The state is each day's first arrival (one row per day, ``<table>/first_seen``); every
    micro-batch folds its own first arrivals in, classifies its rows against the closing times
    known so far and adds its on-time counts to ``<table>/counts``. Rows of later batches
    arrive later, so they can never close a day for an earlier row. Both tables are written per
    batch id, so a replayed batch rebuilds the same versions.
    """
    sums = ["observations", *EVENT_NAMES]

    def apply(df: DataFrame, batch_id: int) -> None:
        with read_once(df):
            count_batch(df, batch_id)

    def count_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        seen = read_keyed_table(spark, f"{table}/first_seen", max_version=batch_id)
        first = arrivals.first_arrivals(df)
        if seen is not None:
            first = seen.unionByName(first).groupBy("date").agg(F.min("first_seen").alias("first_seen"))
        first = spark.read.parquet(write_snapshot(first, f"{table}/first_seen", batch_id + 1))
        counts = arrivals.daily_event_counts(arrivals.drop_late(df, arrivals.closing_times(first, delay_days)))
        earlier = read_keyed_table(spark, f"{table}/counts", max_version=batch_id)
        if earlier is not None:
            counts = earlier.unionByName(counts).groupBy("date").agg(*[F.sum(c).alias(c) for c in sums])
        write_snapshot(counts, f"{table}/counts", batch_id + 1)

    drain(stream.sparkSession, stream.writeStream.foreachBatch(apply), checkpoint)
    return read_keyed_table(stream.sparkSession, f"{table}/counts")


def silent_station_alarms(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """One alarm for each time that a station sent nothing for over a week.

    Alarms are appended to ``table`` as soon as later arrivals show the silence; the stations' last
    arrivals and timers live in Spark's checkpointed state. ``stream`` is in order of arrival.
    """
    writer = station_alarms(stream).writeStream.format("parquet").option("path", table).outputMode("append")
    drain(stream.sparkSession, writer, checkpoint)
    alarms = stream.sparkSession.read.schema(ALARM_SCHEMA).parquet(table)
    last = F.col("last_received")
    return alarms.select(
        "station", F.timestamp_micros(last).alias("last_received_at"), F.timestamp_micros(last + SILENCE).alias("alarm_at")
    )


def rating_sessions(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Users' sessions of rating films, kept current while ratings arrive in any order.

    Sessions are stored in buckets of users. A batch adds its own parts to the sessions of the buckets
    that it touches, and may so extend, join or precede sessions stored before.
    """
    bucket = F.concat(F.lit("b"), F.pmod(F.xxhash64("user_id"), F.lit(STATE_BUCKETS)))

    def apply(df: DataFrame, batch_id: int) -> None:
        with read_once(s.session_parts(df)) as parts:
            merge_into_partitioned_table(
                parts, table, bucket, batch_id + 1, lambda rows: s.join_sessions(rows, also_by=(PERIOD,))
            )

    drain(stream.sparkSession, stream.writeStream.foreachBatch(apply), checkpoint)
    return s.count_films(read_partitioned_table(stream.sparkSession, table))


STREAM_JOBS: dict[str, Callable[[DataFrame, str, str], DataFrame]] = {
    "streaming_event_counts": streaming_event_counts,
    "streaming_movie_rating_counts": streaming_movie_rating_counts,
    "streaming_region_season_temperature": streaming_region_season_temperature,
    "streaming_observation_ingest": streaming_observation_ingest,
    "incremental_station_season_stats": incremental_station_season_stats,
    "silent_station_alarms": silent_station_alarms,
    "rating_sessions": rating_sessions,
    "late_observation_watermark_counts": streaming_watermark_counts,
}
