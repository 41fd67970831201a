"""Storms against a plain comparison of all reports; components of made-up graphs."""

import datetime as dt
import math

import numpy as np
import pytest

from skyreel.operators import storms
from skyreel.operators.components import connected_components
from skyreel.operators.storms import storm_tracks

COLUMNS = "station string, date date, latitude double, longitude double, frshtt string"


def plain_storms(rows):
    """Every storm's reports, by comparing each report with each other one."""
    reports = sorted({(date, s, lat, lon) for s, date, lat, lon, _ in rows})
    vectors = {}
    for r in reports:
        lat, lon = math.radians(r[2]), math.radians(r[3])
        vectors[r] = np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])
    left, storms = set(reports), []
    for report in reports:
        if report not in left:
            continue
        left.remove(report)
        storm = [report]
        for a in storm:
            near = [
                b for b in left
                if abs((a[0] - b[0]).days) <= 1 and 2 * 6371 * math.asin(min(1, np.linalg.norm(vectors[a] - vectors[b]) / 2)) <= 200
            ]
            left.difference_update(near)
            storm += near
        for date in sorted({r[0] for r in storm}):
            x, y, z = sum(vectors[r] for r in storm if r[0] == date)
            centre = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
            storms.append((*report, date, sum(r[0] == date for r in storm), *centre))
    return storms


@pytest.mark.parametrize("seed", range(2))
def test_storms_match_plain_comparison(spark, seed):
    random = np.random.default_rng(seed)
    areas = [(45, 55, 0, 15), (-5, 5, 175, 180), (-5, 5, -180, -175), (86, 90, -180, 180)]
    rows = []
    for i in range(400):
        south, north, west, east = areas[i % len(areas)]
        place = round(float(random.uniform(south, north)), 2), round(float(random.uniform(west, east)), 2)
        rows.append((f"s{i % 90:02}", dt.date(2024, 5, 1) + dt.timedelta(int(random.integers(0, 25))), *place, "000010"))
    odd = [
        ("x", None, 1.0, 1.0, "000010"), ("x", rows[0][1], None, 1.0, "000010"), ("x", rows[0][1], 91.0, 1.0, "000010"),
        ("x", rows[0][1], float("nan"), 1.0, "000010"), ("x", *rows[0][1:4], None), ("x", *rows[0][1:4], "010000"),
    ]
    short = [(*r[:4], "10") for r in rows[:50]]  # the same flags without their leading zeros
    found = sorted(map(tuple, storm_tracks(spark.createDataFrame(rows + odd + short, COLUMNS)).collect()))
    expected = sorted((date, *rest) for date, *rest in plain_storms(rows))
    assert [r[:6] for r in found] == [r[:6] for r in expected]
    np.testing.assert_allclose([r[6:] for r in found], [r[6:] for r in expected], atol=1e-6)
    assert len({r[:4] for r in found}) < len(found)


def test_storms_that_cross_many_areas(spark, monkeypatch):
    for name, value in (("AREA_CUBES", 3), ("AREA_DAYS", 2), ("COMPARED_PAIRS", 40)):
        monkeypatch.setattr(storms, name, value)
    random = np.random.default_rng(5)
    rows = [
        (f"s{i}", dt.date(1969, 12, 25) + dt.timedelta(int(random.integers(0, 12))), *random.uniform((-8, -9), (8, 9)).round(2).tolist(), "000010")
        for i in range(400)
    ]
    found = sorted(tuple(r)[:6] for r in storm_tracks(spark.createDataFrame(rows, COLUMNS)).collect())
    assert found == sorted(r[:6] for r in plain_storms(rows))


def test_no_thunder_gives_no_storms(spark):
    assert storm_tracks(spark.createDataFrame([], COLUMNS)).count() == 0


def test_components_of_chains_stars_and_lone_nodes(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(500 + i, 400) for i in range(50)]
    edges = spark.createDataFrame([*chain, *star, *star, (7, 7), (2, 1), (3, 2), (1, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(edges.repartition(5)).collect()))
    assert found == (
        {i: 100 for i in range(100, 301)} | {500 + i: 400 for i in range(50)} | {400: 400, 7: 7, 1: 1, 2: 1, 3: 1}
    )
