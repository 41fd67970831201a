"""Breaks in station series: the search against a plain version, and shifts planted in made-up tables."""

import datetime as dt

import numpy as np
import pytest

from skyreel.operators.breaks import shifts, station_series_breaks


def plain_shifts(values, offset=0):
    n, best = len(values), None
    if n < 60 or len(set(values)) == 1:
        return []
    scaled = [(v - np.mean(values)) / np.std(values) for v in values]
    for k in range(30, n - 29):
        statistic = k * np.mean(scaled[:k]) ** 2 + (n - k) * np.mean(scaled[k:]) ** 2
        if best is None or statistic > best[1] + 1e-9:
            best = (k, statistic)
    k, statistic = best
    if statistic < 20:
        return []
    found = (offset + k, statistic, np.mean(values[k:]) - np.mean(values[:k]))
    return [found, *plain_shifts(values[:k], offset), *plain_shifts(values[k:], offset + k)]


@pytest.mark.parametrize("seed", range(6))
def test_search_matches_plain_version(seed):
    random = np.random.default_rng(seed)
    levels = np.repeat(random.integers(-3, 4, 5), random.integers(10, 90, 5))
    values = (levels + random.normal(0, 1, len(levels))).round(1)
    found, expected = sorted(shifts(values)), sorted(plain_shifts(list(values)))
    assert len(found) == len(expected) > 0
    np.testing.assert_allclose(found, expected)


def test_short_and_equal_series_have_no_breaks():
    step = np.repeat([0.0, 9.0], 30)
    assert [at for at, *_ in shifts(step)] == [30]
    assert not list(shifts(step[:-1])) and not list(shifts(np.full(100, 0.1))) and not list(shifts(step[:0]))


def test_planted_shift_is_found_at_its_station_only(spark):
    random = np.random.default_rng(1)
    first = dt.date(2024, 1, 1)
    # Seven far-apart stations share the weather; the last moves to a colder place after 100 days.
    rows = []
    for day in range(200):
        weather = float(random.normal(50, 10))
        for s in range(7):
            shift = -9.0 if s == 6 and day >= 100 else 0.0
            rows.append((f"s{s}", first + dt.timedelta(day), weather + shift + float(random.normal(0, 1))))
    observations = spark.createDataFrame(rows, "station string, date date, temp double")
    places = [(f"s{s}", 10.0 + s * s, 5.0) for s in range(7)]
    stations = spark.createDataFrame(places, "station string, latitude double, longitude double")
    found = {r.station: r for r in station_series_breaks(observations, stations).collect() if abs(r.shift_c) > 2}
    assert set(found) == {"s6"}
    assert abs((found["s6"].break_date - first).days - 100) <= 2 and found["s6"].shift_c == pytest.approx(-5, abs=0.3)
    assert station_series_breaks(observations.limit(0), stations).count() == 0
