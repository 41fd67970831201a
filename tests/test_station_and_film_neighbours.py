"""Nearest stations, next-day forecasts, archive backfill and films liked together."""

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from skyreel.operators import arrivals, companions
from skyreel.operators.forecast import next_day_temperature_forecast
from skyreel.operators.neighbours import nearest_stations
from skyreel.plans import sql
from skyreel.sources.tables import new_work_dir
from tests.compare import assert_same


def test_nearest_stations_match_brute_force(spark):
    random = np.random.default_rng(3)
    # A dense area, the whole globe, both sides of the date line, a pole, and nine stations at one place.
    places = [*random.uniform((40, 0), (45, 8), (60, 2)).tolist(), *random.uniform((-90, -180), (90, 180), (40, 2)).tolist()]
    places += [[10.0, 179.9], [10.0, -179.9], [90.0, 0.0], [89.9, 170.0]] + [[5.0, 5.0]] * 9
    rows = [(f"s{i:03}", *place) for i, place in enumerate(places)]
    invalid = [("x1", None, 3.0), ("x2", 95.0, 3.0), ("x3", float("nan"), 3.0)]
    found = {}
    for r in nearest_stations(spark.createDataFrame(rows + invalid, "station string, latitude double, longitude double")).collect():
        found.setdefault(r.station, set()).add(r.neighbour)

    def haversine(a, b):
        lat, lon, lat2, lon2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        return math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2

    assert found == {a[0]: {b[0] for b in sorted((b for b in rows if b != a), key=lambda b: (haversine(a, b), b[0]))[:5]} for a in rows}


def test_few_stations_are_all_neighbours(spark):
    stations = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0)], "station string, latitude double, longitude double")
    assert sorted(map(tuple, nearest_stations(stations).collect())) == [("a", "b"), ("b", "a")]
    assert nearest_stations(stations.limit(0)).count() == 0


def test_forecast_beats_repeating_today(spark, sf001):
    observations = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    folder = new_work_dir(spark, "forecast-test")
    cut_off = dt.date(2024, 3, 31)
    forecast = next_day_temperature_forecast(observations, cut_off, folder).toPandas()
    assert forecast["prediction"].notna().all() and not forecast.duplicated(["station", "date"]).any()
    assert forecast["date"].min() > cut_off
    days = observations.where("temp != 9999.9 and date is not null").groupBy("station", F.date_add("date", 1).alias("date"))
    today = days.agg(F.avg((F.col("temp") - 32) * 5 / 9).alias("today")).toPandas()
    known = forecast.merge(today, on=["station", "date"]).dropna(subset=["actual"])
    errors = [((known[c] - known["actual"]) ** 2).mean() ** 0.5 for c in ("prediction", "today")]
    assert len(known) > 1000 and errors[0] <= 0.85 * errors[1]
    from pyspark.ml.regression import LinearRegressionModel

    assert LinearRegressionModel.load(folder).intercept == 0


def test_forecast_without_past_repeats_today(spark):
    rows = [("a", dt.date(2024, 5, 1), 50.0), ("a", dt.date(2024, 5, 2), 68.0), ("a", dt.date(2024, 5, 3), 9999.9)]
    observations = spark.createDataFrame(rows, "station string, date date, temp double")
    result = next_day_temperature_forecast(observations, dt.date(2024, 3, 31), new_work_dir(spark, "forecast-test"))
    assert sorted(map(tuple, result.collect())) == [
        ("a", dt.date(2024, 5, 2), 10.0, 20.0),
        ("a", dt.date(2024, 5, 3), 20.0, None),
    ]


def test_films_liked_together_over_many_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(companions, "BLOCK_FILMS", 100)
    monkeypatch.setattr(companions, "BLOCK_USERS", 300)
    films, ratings = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("films", "film_ratings"))
    assert_same(companions.films_liked_together(films, ratings), sf001, sql.statement("films_liked_together"))
    assert companions.films_liked_together(films, ratings.limit(0)).count() == 0


def test_only_the_best_companions_leave_a_pair_of_blocks(spark, sf001, monkeypatch):
    films, ratings = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("films", "film_ratings"))
    liked = companions.likes(films, ratings)
    fans = liked.groupBy("movie_id").agg(F.count("*").alias("fans"))
    for name in ("COUNTED_LIKES", "KEPT_PAIRS"):
        monkeypatch.setattr(companions, name, 50)
    found = companions.similar_films(liked, fans, 2, 1).groupBy("movieId").count()
    assert found.agg(F.max("count")).first()[0] <= 2 * companions.LEAST_BLOCKS
    assert_same(companions.films_liked_together(films, ratings), sf001, sql.statement("films_liked_together"))


def test_backfill_adds_only_days_never_received(spark):
    day, received = dt.date(2024, 1, 1), dt.datetime(2024, 1, 5)
    values = "name string, latitude double, longitude double, temp double, prcp double, frshtt string"
    old = ("n", 1.0, 2.0, 30.0, 0.0, "010000")
    observations = spark.createDataFrame(
        [("a", day, *old, received), ("a", None, *old, received)], f"station string, date date, {values}, received_at timestamp"
    )
    new = ("n", 1.0, 2.0, 99.0, 99.99, None)
    archive = spark.createDataFrame(
        [("a", day, *new), ("b", day, *new), ("b", day, *new), ("0a", day, *new), (None, day, *new), ("a", None, *new)],
        f"station string, date date, {values}",
    )
    folder = new_work_dir(spark, "backfill-test")
    added = arrivals.backfill_station_days(archive, observations, folder)
    assert sorted(map(tuple, added.collect())) == [("0a", day, *new), ("b", day, *new)]
    completed = spark.read.parquet(f"{folder}/completed")
    assert {(r.station, r.temp) for r in completed.collect()} == {("a", 30.0), ("b", 99.0), ("0a", 99.0)}
    assert spark.read.parquet(f"{folder}/set_aside").count() == 2
    second = new_work_dir(spark, "backfill-test")
    assert arrivals.backfill_station_days(archive, completed, second).count() == 0
    assert Counter(spark.read.parquet(f"{second}/completed").collect()) == Counter(completed.collect())
