"""Every job with a stored DuckDB statement returns the same rows as that statement."""

import pytest

from skyreel.plans import film_jobs, sql, weather_jobs
from tests.compare import assert_same

BATCH_JOBS = {}
for module in (weather_jobs, film_jobs):
    for name in sql.names():
        if hasattr(module, name):
            BATCH_JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_job_matches_duckdb_at_sf001(spark, sf001, name):
    assert_same(BATCH_JOBS[name](spark, sf001), sf001, sql.statement(name))


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_job_matches_duckdb_on_odd_rows(spark, odd, name):
    assert_same(BATCH_JOBS[name](spark, odd), odd, sql.statement(name))


@pytest.mark.parametrize(
    "name", ["late_arrival_report", "ratings_by_month", "late_observation_watermark_counts", "station_rolling_temperature"]
)
def test_time_handling_ignores_session_time_zone(spark, sf001, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(BATCH_JOBS[name](spark, sf001), sf001, sql.statement(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
