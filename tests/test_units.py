"""Hand-sized cases with expected values worked out by hand, merge laws and plan checks.

The station names, films and ratings below are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyreel.functions import decode_event_flags, rating_value, region_of_coordinates, release_year
from skyreel.operators import films as f
from skyreel.operators import geo, upsert
from skyreel.operators import weather as w

OBS_SCHEMA = (
    "station string, date date, latitude double, longitude double, name string, temp double, "
    "prcp double, frshtt string, received_at timestamp"
)


def d(s):
    return dt.date.fromisoformat(s) if s else None


T0 = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def weather(spark):
    rows = [
        ("00100099999", d("2024-01-15"), 40.0, -100.0, "PLAINS, US", 32.0, 0.00, "001000"),
        ("00100099999", d("2024-02-29"), 40.0, -100.0, "PLAINS, US", 50.0, 0.20, "010000"),
        ("00100099999", d("2023-12-31"), 40.0, -100.0, "PLAINS, US", 41.0, 0.10, "110000"),
        ("00200099999", d("2024-01-15"), 30.0, -90.0, "DELTA, US", 77.0, 99.99, "010010"),
        ("00300099999", d("2024-03-01"), 35.0, 20.0, "EDGE", 59.0, 0.00, "000000"),
        ("00300099999", None, 35.0, 20.0, "EDGE", None, 0.00, None),
        ("00400099999", d("2024-07-04"), 0.0, 120.0, "ISLE", 86.0, 1.00, "010111"),
        ("00500099999", d("2024-10-10"), 64.0, -150.0, "NORTH", 23.0, 0.00, "100000"),
        ("00600099999", d("2024-05-27"), None, None, None, 68.0, 0.00, "000000"),
    ]
    return spark.createDataFrame([r + (T0,) for r in rows], OBS_SCHEMA)


def test_global_mean(weather):
    assert w.global_average_temperature(weather).first()[0] == pytest.approx(12.5)


def test_season_means(weather):
    got = {r[0]: r[1] for r in w.temperature_by_season(weather).collect()}
    assert got.pop("Unknown") is None
    assert got == pytest.approx({"Autumn": -5.0, "Spring": 17.5, "Summer": 30.0, "Winter": 10.0})
    assert [r[0] for r in w.temperature_by_season(weather).collect()] == sorted([*got, "Unknown"])


def test_station_groups_and_region_means(weather):
    stats = w.station_season_stats(weather)
    assert stats.count() == 7
    plains = stats.where("NAME = 'PLAINS, US' AND Season = 'Winter'").first()
    assert plains.Avg_Temp_Celsius == pytest.approx(5.0) and plains.Avg_Precipitation == pytest.approx(0.1)
    delta = stats.where("NAME = 'DELTA, US'").first()
    assert delta.Avg_Precipitation == pytest.approx(99.99)
    masked = w.station_season_stats(weather, mask_missing=True).where("NAME = 'DELTA, US'").first()
    assert masked.Avg_Precipitation is None
    got = {(r[0], r[1]): r[2] for r in w.region_season_temperature(weather).collect()}
    assert got[("North America", "Winter")] == pytest.approx(15.0)
    assert got[("Europe", "Spring")] == pytest.approx(15.0)
    assert got[("Europe", "Unknown")] is None
    assert got[("Oceania", "Summer")] == pytest.approx(30.0)
    assert got[("Unknown", "Autumn")] == pytest.approx(-5.0)
    assert got[(None, "Spring")] == pytest.approx(20.0)


def test_event_counts(weather):
    assert tuple(w.weather_event_counts(weather).first()) == (2, 4, 1, 1, 2, 1)


def test_event_counts_unpadded_and_empty(spark, weather):
    lost = spark.createDataFrame([("10000",), ("0",), ("1",), (None,)], "frshtt string")
    assert tuple(w.weather_event_counts(lost).first()) == (0, 1, 0, 0, 0, 1)
    assert tuple(w.weather_event_counts(lost, pad=False).first()) == (2, 0, 0, 0, 0, 0)
    assert tuple(w.weather_event_counts(weather.limit(0)).first()) == (None,) * 6


@pytest.mark.parametrize(
    "lat, lon, region",
    [
        (24.396308, -125.0, "North America"),
        (49.4, -100.0, "Unknown"),
        (-60.0, 0.0, "Antarctica"),
        (35.0, 20.0, "Europe"),
        (50.0, 60.0, "Europe"),
        (24.7, 46.7, "Africa"),
        (25.0, 55.0, "Unknown"),
        (-56.0, -81.0, "South America"),
        (10.0, 110.0, "Oceania"),
        (10.1, 110.0, "Asia"),
        (None, 20.0, None),
        (float("nan"), 20.0, "Unknown"),
    ],
)
def test_region_edges(spark, lat, lon, region):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(region_of_coordinates("lat", "lon")).first()[0] == region


def test_flag_decoding_pads_and_truncates(spark):
    df = spark.createDataFrame([("10000",), ("1111111",), ("01x",), (None,)], "f string")
    rows = [tuple(r[0]) for r in df.select(decode_event_flags("f")).collect()]
    assert rows[0] == (False, True, False, False, False, False)
    assert rows[1] == (True,) * 6
    assert rows[2] == (False, False, False, False, True, False)
    assert rows[3] == (None,) * 6


@pytest.mark.parametrize(
    "text, value",
    [("4.0", 4.0), ("4", 4.0), (" 4.0 ", 4.0), ("", None), ("n/a", None), ("NaN", None), ("4,5", None),
     ("five", None), ("0", 0.0), ("6", 6.0), ("-1", -1.0), (None, None), ("1e3", None), (".5", 0.5)],
)
def test_rating_value(spark, text, value):
    df = spark.createDataFrame([(text,)], "r string")
    assert df.select(rating_value("r")).first()[0] == value


@pytest.mark.parametrize(
    "title, year",
    [("Harbor, The (1990)", 1990), ("Blank (2010) ", 2010), ("No year", None), ("(1999) later", None)],
)
def test_release_year(spark, title, year):
    assert spark.createDataFrame([(title,)], "t string").select(release_year("t")).first()[0] == year


@pytest.fixture(scope="module")
def catalogue(spark):
    films = spark.createDataFrame(
        [(1, "Harbor, The (1990)", "Drama|War"), (2, 'Say "Hi", Bob (2001)', "Comedy|Drama"),
         (3, "Blank (2010)", "(no genres listed)"), (4, "Unrated (2020)", "Horror")],
        "movie_id bigint, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, "5.0", 1000), (2, 1, "4.0", 1001), (3, 1, None, 1002), (1, 2, "3.0", 1003),
         (2, 2, "2.0", 1004), (1, 3, "5.0", 1005), (1, 9, "5.0", 1006), (2, 9, "5.0", 1007)],
        "user_id bigint, movie_id bigint, rating string, rated_at bigint",
    )
    return films, ratings


def test_rating_stats(catalogue):
    _, ratings = catalogue
    got = {r[0]: (r[1], r[2]) for r in f.movie_rating_stats(ratings).collect()}
    assert got == {1: (2, 4.5), 2: (2, 2.5), 3: (1, 5.0), 9: (2, 5.0)}


def test_best_films_limit_before_join(catalogue):
    films, ratings = catalogue
    assert [r[0] for r in f.best_films(films, ratings, min_ratings=2, k=2).collect()] == [1]
    assert f.best_films(films, ratings, min_ratings=3).count() == 0
    assert [r[0] for r in f.best_films_sql(films, ratings, min_ratings=3).collect()] == [1]


def test_most_rated_counts_differ_between_forms(catalogue):
    films, ratings = catalogue
    assert [(r[0], r[2]) for r in f.most_rated_films(films, ratings, k=2).collect()] == [(1, 2), (2, 2)]
    assert [(r[0], r[2]) for r in f.most_rated_films_sql(films, ratings, k=2).collect()] == [(1, 3), (2, 2)]


def test_genre_means(catalogue):
    films, ratings = catalogue
    want = {"Drama": 3.5, "War": 4.5, "Comedy": 2.5, "(no genres listed)": 5.0}
    assert {r[0]: r[1] for r in f.genre_average_rating(films, ratings).collect()} == want
    assert {r[0]: r[1] for r in f.genre_average_rating_sql(films, ratings).collect()} == want


def test_explode_genres_keeps_empty_tokens(spark):
    films = spark.createDataFrame([(1, "t", "A||B "), (2, "u", None)], "movie_id bigint, title string, genres string")
    assert [tuple(r) for r in f.explode_genres(films).orderBy("position").collect()] == [
        (1, 1, "A"), (1, 2, ""), (1, 3, "B ")
    ]


def test_upsert_replaces_adds_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k int, v string")
    once = upsert.upsert_by_key(target, batch, ["k"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    twice = upsert.upsert_by_key(once, batch, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_upsert_rejects_conflicting_batch(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(Exception, match="conflicting batch rows"):
        upsert.upsert_by_key(target, batch, ["k"]).collect()


def test_latest_merge_ignores_batch_order(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(5), rng.randrange(4), rng.randrange(3), rng.choice(["x", "y", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k int, j int, t int, v string")
    whole = sorted(tuple(r) for r in upsert.latest_by_key(df, ["k", "j"], "t").collect())
    parts = df.randomSplit([1.0, 1.0, 1.0], seed=3)
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        acc = upsert.latest_by_key(parts[order[0]], ["k", "j"], "t")
        for i in order[1:]:
            acc = upsert.merge_latest(acc, parts[i], ["k", "j"], "t")
        assert sorted(tuple(r) for r in acc.collect()) == whole


def test_boxes_pick_lowest_priority_and_keep_points(spark):
    boxes = spark.createDataFrame(
        [(2, "B", "Bee", -10.0, 10.0, -10.0, 10.0), (1, "A", "Ay", 0.0, 5.0, 0.0, 5.0)],
        "box_id bigint, country string, country_name string, lat_min double, lat_max double, lon_min double, lon_max double",
    )
    points = spark.createDataFrame(
        [(1.0, 1.0), (5.0, 5.0), (-3.0, 2.0), (20.0, 0.0), (None, 1.0), (float("nan"), 1.0), (1.0, 1.0)],
        "latitude double, longitude double",
    )
    got = geo.locate_in_boxes(points, boxes).collect()
    assert len(got) == 7
    by = {(r[0], r[1]): r[2] for r in got if r[0] is not None and r[0] == r[0]}
    assert by[(1.0, 1.0)] == "A" and by[(5.0, 5.0)] == "A" and by[(-3.0, 2.0)] == "B" and by[(20.0, 0.0)] is None
    assert [r[2] for r in got if r[0] is None] == [None]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_use_take_ordered(catalogue):
    films, ratings = catalogue
    for df in (f.best_films(films, ratings), f.most_rated_films(films, ratings), f.most_rated_films_sql(films, ratings)):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_no_python_evaluation_in_plans(catalogue, weather):
    films, ratings = catalogue
    frames = [
        w.region_season_temperature(weather), w.station_season_report(w.station_season_stats(weather)),
        w.event_counts_rollup(weather), f.genre_average_rating(films, ratings), f.best_films_by_genre(films, ratings),
    ]
    for df in frames:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_row_level_genre_join_gives_the_same_means(catalogue):
    films, ratings = catalogue
    joined = f.join_genre_ratings(f.film_genres(films), ratings)
    rows = joined.groupBy("genre").agg(F.avg(rating_value("rating")).alias("m")).collect()
    assert {r[0]: r[1] for r in rows} == {r[0]: r[1] for r in f.genre_average_rating(films, ratings).collect()}


def test_merge_statement_names_keys_and_payload():
    from skyreel.sources.keyed import merge_statement

    sql = merge_statement("ten_movies_averagerating", "stage", ["movieId", "title", "avgRating"], ["movieId"])
    assert sql.startswith("MERGE INTO ten_movies_averagerating t USING stage s ON t.movieId = s.movieId ")
    assert "UPDATE SET title = s.title, avgRating = s.avgRating" in sql
    assert sql.endswith("INSERT (movieId, title, avgRating) VALUES (s.movieId, s.title, s.avgRating)")


def test_period_table_merges_only_touched_periods(spark, tmp_path):
    from skyreel.sources.keyed import merge_latest_into_partitioned_table, read_partitioned_table

    table = str(tmp_path / "t")
    schema = "k int, p string, t int, v string"
    first = spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 1, "y")], schema)
    second = spark.createDataFrame([(1, "a", 2, "X"), (3, "a", 1, "z"), (1, "a", 0, "old")], schema)
    merge_latest_into_partitioned_table(first, table, ["k"], "t", F.col("p"), version=1)
    merge_latest_into_partitioned_table(second, table, ["k"], "t", F.col("p"), version=2)
    merge_latest_into_partitioned_table(second, table, ["k"], "t", F.col("p"), version=2)
    got = sorted(tuple(r) for r in read_partitioned_table(spark, table).select("k", "p", "t", "v").collect())
    assert got == [(1, "a", 2, "X"), (2, "b", 1, "y"), (3, "a", 1, "z")]


def test_conform_rounds_half_away_from_zero(spark):
    from skyreel.plans.reports import conform_result

    df = spark.createDataFrame([("a", 4.225), ("b", 2.675), ("c", -1.005)], "t string, v double")
    got = {r["t"]: str(r["v"]) for r in conform_result(df, "v", ("t",)).collect()}
    assert got == {"a": "4.23", "b": "2.68", "c": "-1.01"}


def test_report_with_a_long_title_publishes_nothing(spark, tmp_path):
    import os

    from skyreel.plans.reports import ValidationError, film_ratings_report

    # Made-up catalogue: one film with a title longer than the stored 100 characters.
    films = spark.createDataFrame([(1, "x" * 101, "Drama")], "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, "4.0", 1)], "user_id bigint, movie_id bigint, rating string, rated_at bigint")
    out = str(tmp_path / "report")
    with pytest.raises(ValidationError, match="title longer than 100"):
        film_ratings_report(films, ratings, out, min_ratings=1)
    assert not os.path.exists(out) or not any(n for n in os.listdir(out) if not n.startswith("."))


def test_report_upserts_keep_earlier_keys(spark, tmp_path):
    from skyreel.plans.reports import film_ratings_report
    from skyreel.sources.keyed import read_keyed_table

    films = spark.createDataFrame(
        [(1, "One (2000)", "Drama"), (2, "Two (2001)", "War")], "movie_id bigint, title string, genres string"
    )
    first = spark.createDataFrame([(1, 1, "4.0", 1)], "user_id bigint, movie_id bigint, rating string, rated_at bigint")
    second = spark.createDataFrame([(1, 2, "3.0", 2)], "user_id bigint, movie_id bigint, rating string, rated_at bigint")
    out = str(tmp_path / "report")
    film_ratings_report(films, first, out, min_ratings=1, updated_at="2024-01-01 00:00:00")
    film_ratings_report(films, second, out, min_ratings=1, updated_at="2024-01-02 00:00:00")
    genres = read_keyed_table(spark, f"{out}/genres_average_rating")
    assert sorted((r["genres"], str(r["avgRating"])) for r in genres.collect()) == [("Drama", "4.00"), ("War", "3.00")]
    best = read_keyed_table(spark, f"{out}/ten_movies_averagerating")
    assert sorted(r["movieId"] for r in best.collect()) == [1, 2]


def test_weather_report_rejects_missing_columns(weather, tmp_path):
    from skyreel.plans.reports import weather_report

    with pytest.raises(ValueError, match="prcp, frshtt"):
        weather_report(weather.drop("prcp", "frshtt"), str(tmp_path / "report"))


def test_weather_report_tables_agree_with_direct_queries(weather, tmp_path):
    from skyreel.plans.reports import WEATHER_RESULTS, weather_report

    out = weather_report(weather, str(tmp_path / "report"))
    assert set(out) == set(WEATHER_RESULTS)
    assert out["global_average_temperature"].first()[0] == pytest.approx(12.5)
    assert tuple(out["weather_event_counts"].first()) == (2, 4, 1, 1, 2, 1)
    direct = {(r[0], r[1]): r[2] for r in w.region_season_temperature(weather).collect()}
    shared = {(r[0], r[1]): r[2] for r in out["region_season_temperature"].collect()}
    assert shared.keys() == direct.keys()
    assert all((shared[k] is None and direct[k] is None) or shared[k] == pytest.approx(direct[k]) for k in direct)
    assert out["station_season_report"].count() == 7


def test_relabelled_regions(spark):
    from skyreel.functions import relabel_regions

    boxes, unknown = relabel_regions(["NA", "AN", "EU", "AF", "SA", "OC", "AS", "??"])
    df = spark.createDataFrame([(35.0, 20.0), (25.0, 55.0), (None, 1.0)], "lat double, lon double")
    got = [r[0] for r in df.select(region_of_coordinates("lat", "lon", boxes, unknown)).collect()]
    assert got == ["EU", "??", None]
    with pytest.raises(ValueError):
        relabel_regions(["only", "two"])


def test_flags_from_numbers_restore_zeros(spark):
    from skyreel.functions import flags_from_number

    df = spark.createDataFrame([(10000.0,), (0.0,), (110000.0,), (None,)], "f double")
    assert [r[0] for r in df.select(flags_from_number("f")).collect()] == ["010000", "000000", "110000", None]
    text = spark.createDataFrame([("10000.0",), ("10000",)], "f string")
    assert [r[0] for r in text.select(flags_from_number("f")).collect()] == ["010000", "010000"]


def test_additive_period_table_replay_adds_once(spark, tmp_path):
    from skyreel.sources.keyed import add_into_partitioned_table, read_partitioned_table

    table = str(tmp_path / "sums")
    first = spark.createDataFrame([("a", "s1", 1.0), ("b", "s2", 2.0)], "k string, p string, x double")
    second = spark.createDataFrame([("a", "s1", 10.0), ("c", "s1", 5.0)], "k string, p string, x double")
    add_into_partitioned_table(first, table, ["k", "p"], ["x"], F.col("p"), version=1)
    add_into_partitioned_table(second, table, ["k", "p"], ["x"], F.col("p"), version=2)
    add_into_partitioned_table(second, table, ["k", "p"], ["x"], F.col("p"), version=2)
    got = sorted(tuple(r) for r in read_partitioned_table(spark, table).select("k", "p", "x").collect())
    assert got == [("a", "s1", 11.0), ("b", "s2", 2.0), ("c", "s1", 5.0)]


def test_empty_input_gives_one_null_mean(weather):
    rows = w.global_average_temperature(weather.limit(0)).collect()
    assert len(rows) == 1 and rows[0][0] is None
    assert w.temperature_by_season(weather.limit(0)).count() == 0


def test_ratings_report_conforms_without_publishing(catalogue):
    from skyreel.plans.reports import ratings_report

    films, ratings = catalogue
    out = ratings_report(films, ratings, min_ratings=2, k=2)
    assert set(out) == {"best", "genre", "most"}
    assert [(r["movieId"], str(r["avgRating"])) for r in out["best"].collect()] == [(1, "4.50")]
    assert dict(out["most"].select("movieId", "ratingCnt").collect()) == {1: 3, 2: 2}
    assert out["genre"].where("_problem IS NOT NULL").count() == 0
