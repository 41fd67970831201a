"""Streaming jobs over small made-up drops: drained in two runs from one checkpoint, they equal
the batch operators over all rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from skyreel.operators import arrivals, weather as w
from skyreel.operators.upsert import latest_by_key
from skyreel.streaming import jobs

SCHEMA = (
    "station string, date date, latitude double, longitude double, name string, temp double, "
    "prcp double, frshtt string, received_at timestamp"
)


def made_up_rows():
    # Invented station-days: repeats, a late re-send, a NULL date, NULL coordinates.
    base = dt.datetime(2024, 1, 1, 6)
    rows = []
    for i in range(40):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 12)
        arrival = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1, minutes=i)
        rows.append((f"0010{i % 3}099999", day, 40.0 + i % 3, -100.0, f"STN {i % 3}", 30.0 + i, 0.1 * (i % 4),
                     "0" * (i % 6) + "1" + "0" * (5 - i % 6), arrival))
    rows.append(("00100099999", dt.date(2024, 1, 2), 40.0, -100.0, "STN 0", 99.0, 0.0, "000000", base + dt.timedelta(days=20)))
    rows.append(("00200099999", None, None, None, None, 50.0, 0.0, None, base + dt.timedelta(days=3)))
    rows.append(rows[5])
    return rows


@pytest.fixture()
def drops(spark, tmp_path):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    folders = []
    for i, (lo, hi) in enumerate([(0, 5), (5, 10), (10, 40)]):
        part = df.where((F.dayofyear("received_at") > lo) & (F.dayofyear("received_at") <= hi)) if i < 2 else df.where(
            F.dayofyear("received_at") > lo
        )
        folder = str(tmp_path / f"drops/part={i}")
        part.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return df, str(tmp_path / "drops"), folders


def run_twice(spark, name, source_root, folders, tmp_path):
    live = str(tmp_path / "live")
    os.makedirs(live)
    result = None
    for chunk in (folders[:2], folders[2:]):
        for folder in chunk:
            shutil.copytree(folder, os.path.join(live, os.path.basename(folder)))
        stream = jobs.file_stream(spark, live, spark.createDataFrame([], SCHEMA + ", part int").schema, 1).drop("part")
        result = jobs.STREAM_JOBS[name](stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    return result


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_event_counts_stream(spark, drops, tmp_path):
    df, root, folders = drops
    got = run_twice(spark, "streaming_event_counts", root, folders, tmp_path)
    assert rows_of(got) == rows_of(w.weather_event_counts(df))


def test_station_day_ingest_stream(spark, drops, tmp_path):
    df, root, folders = drops
    got = run_twice(spark, "streaming_observation_ingest", root, folders, tmp_path)
    want = latest_by_key(df.where("date IS NOT NULL"), ["station", "date"], "received_at")
    assert rows_of(got.select(*df.columns)) == rows_of(want)


def test_watermark_stream_matches_batch(spark, drops, tmp_path):
    df, root, folders = drops
    got = run_twice(spark, "late_observation_watermark_counts", root, folders, tmp_path)
    assert rows_of(got) == rows_of(arrivals.late_observation_watermark_counts(df))
    assert got.agg(F.sum("observations")).first()[0] < df.where("date IS NOT NULL").count()


def test_stream_leaves_the_session_setting_alone(spark, drops, tmp_path):
    df, root, folders = drops
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = run_twice(spark, "streaming_event_counts", root, folders, tmp_path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
        assert rows_of(got) == rows_of(w.weather_event_counts(df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
