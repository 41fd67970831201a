"""Database upserts of the film results, with a recorded connection instead of a database."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyreel.plans import reports
from skyreel.sources import keyed

# Made-up credentials and films.
PROPERTIES = {"user": "writer", "password": "made-up"}
FILMS = [(1, "Harbor (1990)", "Drama|War"), (2, "Quiet (2001)", "Drama"), (3, "Unrated (2010)", "Comedy")]


@pytest.fixture()
def log(monkeypatch):
    """Staged tables and statements in the order in which they reach the database."""
    steps = []

    def stage(writer, url, table, mode=None, properties=None):
        rows = [r.asDict() for r in writer._df.collect()]
        steps.append(("stage", table, mode, properties, rows))

    monkeypatch.setattr(DataFrameWriter, "jdbc", stage)
    return steps


def tables(spark, films=FILMS, rating="4.0"):
    ratings = [(user, film, rating, 100 + user) for user in range(3) for film in (1, 2)]
    return (
        spark.createDataFrame(films, "movie_id long, title string, genres string"),
        spark.createDataFrame(ratings, "user_id long, movie_id long, rating string, rated_at long"),
    )


def publish(log, films, ratings, url="jdbc:postgresql:films"):
    reports.publish_film_results(films, ratings, url, PROPERTIES, lambda sql: log.append(("run", sql)), min_ratings=3)


def test_all_results_are_staged_before_any_table_changes(spark, log):
    publish(log, *tables(spark))
    assert [step[0] for step in log] == ["stage"] * 3 + ["run"] * 3
    names = [table for table, _, _ in reports.FILM_TABLES.values()]
    assert [step[1] for step in log[:3]] == [f"{name}_staging" for name in names]
    assert all(step[2:4] == ("overwrite", PROPERTIES) for step in log[:3])
    best, genres, most = (step[4] for step in log[:3])
    assert [(r["movieId"], r["title"], str(r["avgRating"])) for r in best] == [(1, FILMS[0][1], "4.00"), (2, FILMS[1][1], "4.00")]
    assert {r["genres"]: str(r["avgRating"]) for r in genres} == {"Drama": "4.00", "War": "4.00"}
    assert {r["movieId"]: int(r["ratingCnt"]) for r in most} == {1: 3, 2: 3}
    assert all(r["update_time"] for r in best + genres + most)
    for (_, statement), name, key in zip(log[3:], names, ("movieId", "genres", "movieId")):
        assert statement.startswith(f"MERGE INTO {name} t USING {name}_staging s ON t.{key} = s.{key} WHEN MATCHED")
        assert "update_time = s.update_time" in statement and f"{key} = s.{key}," not in statement


def test_mysql_tables_are_replaced_by_their_primary_key(spark, log):
    publish(log, *tables(spark), url="jdbc:mysql://localhost/films")
    assert log[3][1] == (
        "REPLACE INTO ten_movies_averagerating (movieId, title, avgRating, update_time) "
        "SELECT movieId, title, avgRating, update_time FROM ten_movies_averagerating_staging"
    )


@pytest.mark.parametrize("title", ["x" * 101, None])
def test_no_table_changes_when_a_row_breaks_its_types(spark, log, title):
    films, ratings = tables(spark, [(1, title, "Drama"), *FILMS[1:]])
    with pytest.raises(Exception, match="row breaks the types of ten_movies_averagerating"):
        publish(log, films, ratings)
    assert not [step for step in log if step[0] == "run"]


def test_no_table_changes_when_a_write_fails(spark, log, monkeypatch):
    staged = DataFrameWriter.jdbc

    def fail_later(writer, url, table, **options):
        if "genres" in table:
            raise ConnectionError("connection lost")
        staged(writer, url, table, **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fail_later)
    with pytest.raises(ConnectionError):
        publish(log, *tables(spark))
    assert [step[0] for step in log] == ["stage"]


def test_latest_rows_are_merged_with_one_shuffle(spark, tmp_path, monkeypatch, capsys):
    write, gathered = keyed._write, []

    def explained(df, *rest):
        df.explain()
        gathered.append(rest[-1])
        return write(df, *rest)

    monkeypatch.setattr(keyed, "_write", explained)
    table = str(tmp_path / "latest")
    for version in (1, 2):
        rows = spark.range(40 * version).selectExpr("id % 30 AS k", f"id + {version} AS at", "id % 3 AS month")
        keyed.merge_latest_into_partitioned_table(rows, table, ["k"], "at", F.col("month"), version)
    assert gathered == [True, True] and capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    found = {r["k"]: r["at"] for r in keyed.read_partitioned_table(spark, table).collect()}
    assert found == {k: 2 + max(i for i in range(80) if i % 30 == k) for k in range(30)}
