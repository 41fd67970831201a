"""Approximate queries against exact answers computed by DuckDB, within their stated bounds."""

import math
import os

import pytest

from skyreel.functions.geo import REGION_BOXES
from skyreel.operators import sketches
from tests.compare import duckdb_rows

REGION_SQL = "CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL " + " ".join(
    f"WHEN latitude BETWEEN {a} AND {b} AND longitude BETWEEN {c} AND {d} THEN '{n}'" for n, a, b, c, d in REGION_BOXES
) + " ELSE 'Unknown' END"

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_raters_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    ratings = spark.read.parquet(os.path.join(tables, "film_ratings.parquet"))
    got = {r[0]: r[1] for r in sketches.distinct_raters_per_film(ratings).collect()}
    _, rows = duckdb_rows(tables, "SELECT movie_id, count(DISTINCT user_id) FROM film_ratings GROUP BY movie_id")
    exact = dict(rows)
    assert got.keys() == exact.keys()
    errors = [abs(got[m] - exact[m]) / exact[m] for m in exact]
    assert all(got[m] == exact[m] for m in exact if exact[m] <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_stations_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    obs = spark.read.parquet(os.path.join(tables, "observations.parquet"))
    got = {r[0]: r[1] for r in sketches.distinct_stations_per_region(obs).collect()}
    _, rows = duckdb_rows(tables, f"SELECT {REGION_SQL}, count(DISTINCT station) FROM observations GROUP BY 1")
    exact = dict(rows)
    assert got.keys() == exact.keys()
    for region, n in exact.items():
        assert got[region] == n if n <= 100 else abs(got[region] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_films_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    ratings = spark.read.parquet(os.path.join(tables, "film_ratings.parquet"))
    got = {r[0]: r[1] for r in sketches.frequent_films(ratings).collect()}
    _, rows = duckdb_rows(tables, "SELECT movie_id, count(*) FROM film_ratings GROUP BY movie_id")
    exact = dict(rows)
    total = sum(exact.values())
    assert {m for m, n in exact.items() if n >= 0.01 * total} <= got.keys()
    assert all(exact[m] >= 0.009 * total for m in got)
    assert all(abs(got[m] - exact[m]) <= 0.001 * total for m in got)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    obs = spark.read.parquet(os.path.join(tables, "observations.parquet"))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in sketches.temperature_quantiles(obs).collect()}
    season = ("CASE WHEN month(date) IN (3,4,5) THEN 'Spring' WHEN month(date) IN (6,7,8) THEN 'Summer' "
              "WHEN month(date) IN (9,10,11) THEN 'Autumn' WHEN month(date) IN (12,1,2) THEN 'Winter' ELSE 'Unknown' END")
    _, rows = duckdb_rows(
        tables,
        f"SELECT {REGION_SQL}, {season}, list(c ORDER BY c) FROM (SELECT *, (temp - 32) * 5 / 9 AS c "
        f"FROM observations WHERE temp IS NOT NULL AND temp <> 9999.9) GROUP BY 1, 2",
    )
    assert got.keys() == {(r[0], r[1]) for r in rows}
    for region, season_name, values in rows:
        n, median, p90 = got[(region, season_name)]
        assert n == len(values)
        for q, v in ((0.5, median), (0.9, p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo = sum(x < v - 1e-9 for x in values) + 1
            hi = sum(x <= v + 1e-9 for x in values)
            assert lo <= target + slack and hi >= target - slack
