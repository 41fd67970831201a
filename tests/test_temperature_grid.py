"""The daily temperature grid: dense areas, places at its edges, and estimates for stations left out."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from skyreel.operators.grid import daily_temperature_grid
from skyreel.plans import sql
from skyreel.sources.tables import new_work_dir
from tests.compare import assert_same

DAY = dt.date(2024, 1, 1)


def test_short_first_search_gives_the_same_grid(spark, sf001):
    observations, stations = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("observations", "stations"))
    for first_sought in (1, 9):
        grid = daily_temperature_grid(observations, stations, new_work_dir(spark, "grid-test"), first_sought=first_sought)
        assert_same(grid, sf001, sql.statement("daily_temperature_grid"))


def test_dense_area_poles_and_date_line(spark, tmp_path):
    random = np.random.default_rng(2)
    places = [*random.uniform((40, 0), (45, 5), (60, 2)).tolist(), [90.0, 0.0], [-90.0, 180.0], [2.5, 180.0], [2.5, -180.0]]
    stations = [(f"s{i:02}", *place) for i, place in enumerate(places)] + [("x", None, 1.0), ("y", 99.0, 1.0)]
    # The first 55 stations of the dense area report every other day only.
    rows = [(s[0], DAY + dt.timedelta(d), 50.0 + i) for i, s in enumerate(stations) for d in range(4) if i >= 55 or d % 2]
    observations = spark.createDataFrame([*rows, ("s00", None, 1.0), ("s63", DAY, 9999.9)], "station string, date date, temp double")
    table = spark.createDataFrame(stations, "station string, latitude double, longitude double")
    observations.write.parquet(str(tmp_path / "observations.parquet"))
    table.write.parquet(str(tmp_path / "stations.parquet"))
    folder = new_work_dir(spark, "grid-test")
    grid = daily_temperature_grid(observations, table, folder)
    statement = sql.statement("daily_temperature_grid")
    for name in ("observations", "stations"):
        statement = statement.replace(f"FROM {name}", f"FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    assert_same(grid, str(tmp_path / "none"), statement)
    assert {r.stations for r in grid.where("cell_latitude = 42.5 and cell_longitude = 2.5").collect()} == {5, 8}
    one_date = spark.read.parquet(f"{folder}/date={DAY}")
    assert one_date.count() == grid.where(F.col("date") == DAY).count() > 0
    assert daily_temperature_grid(observations.limit(0), table, new_work_dir(spark, "grid-test")).count() == 0


def test_left_out_stations_are_estimated_better_than_by_the_overall_mean(spark):
    random = np.random.default_rng(4)
    places = random.uniform((-60, -180), (60, 180), (600, 2))
    # Made-up climate: warm at the equator, with a smooth change along the parallels.
    truth = 80 - np.abs(places[:, 0]) + 10 * np.sin(np.radians(places[:, 1]))
    stations = spark.createDataFrame([(f"s{i}", *map(float, p)) for i, p in enumerate(places)], "station string, latitude double, longitude double")
    observations = spark.createDataFrame([(f"s{i}", DAY, float(t)) for i, t in enumerate(truth)], "station string, date date, temp double")
    known = observations.where("station not like '%7'")
    cells = {(r.cell_latitude, r.cell_longitude): r.temp_c for r in daily_temperature_grid(known, stations, new_work_dir(spark, "grid-test")).collect()}
    errors = []
    for i in range(7, 600, 10):
        cell = tuple(float(np.floor(v / 5) * 5 + 2.5) for v in places[i])
        if cell in cells:
            actual = (truth[i] - 32) * 5 / 9
            errors.append((abs(cells[cell] - actual), abs((truth.mean() - 32) * 5 / 9 - actual)))
    by_grid, by_mean = np.mean(errors, axis=0)
    assert len(errors) > 50 and by_grid < by_mean / 2
