"""Storms: thunder reports that are close in place and date, followed from day to day."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.functions.geo import EARTH_RADIUS_KM
from skyreel.functions.weather import event_flag
from skyreel.operators.components import connected_components
from skyreel.sources.tables import stored

THUNDER = 5
AXES = ("x", "y", "z")
# An area has this many cubes on each axis and this many days.
AREA_CUBES, AREA_DAYS = 16, 32
# Pairs of reports compared at once.
COMPARED_PAIRS = 1 << 21
CUBE = ("date", *AXES)


def storm_tracks(observations: DataFrame, most_km: float = 200.0) -> DataFrame:
    """One row per storm and date: the storm's first report, its reports that day and their centre.

    Reports (distinct station, date and position) at most a day and ``most_km`` apart belong to one storm,
    as do those that a chain of such pairs joins. The centre is the direction of the sum of the reports' unit
    vectors. Rows without a date or a valid position are left out.

    Space is cut into cubes so small that all reports of a cube and of consecutive days are linked unseen.
    One task joins the cubes of an area and some weeks, comparing reports only in cubes near each other that
    aren't joined yet. Then cubes that lie in several areas join the storms of these.
    """
    rows = observations.where(event_flag("frshtt", THUNDER) & F.col("date").isNotNull())
    rows = rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    # The cube's diagonal is the straight line between two places most_km apart.
    side = 2 * math.sin(most_km / EARTH_RADIUS_KM / 2) / math.sqrt(3) * 0.999
    lat, lon = F.radians("latitude"), F.radians("longitude")
    reports = stored(
        rows.select("station", "date", "latitude", "longitude")
        .distinct()
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
        .withColumn("cube", F.struct("date", *[F.floor(F.col(axis) / side).cast("int").alias(axis) for axis in AXES])),
        "thunder-reports",
    )
    storms = _storms_of_cubes(reports, most_km)
    first = F.min(F.struct("date", "station", "latitude", "longitude")).alias("first")
    sums = [F.sum(axis).alias(axis) for axis in AXES]
    days = reports.groupBy("cube").agg(first, F.count(F.lit(1)).alias("reports"), *sums)
    days = stored(
        days.join(storms, "cube")
        .groupBy("component", F.col("cube.date").alias("date"))
        .agg(F.min("first").alias("first"), F.sum("reports").alias("reports"), *sums),
        "storm-days",
    )
    starts = days.groupBy("component").agg(F.min("first").alias("start"))
    return days.join(starts, "component").select(
        F.col("start.date").alias("start_date"),
        F.col("start.station").alias("start_station"),
        F.col("start.latitude").alias("start_latitude"),
        F.col("start.longitude").alias("start_longitude"),
        "date",
        "reports",
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("latitude"),
        F.degrees(F.atan2("y", "x")).alias("longitude"),
    )


def _storms_of_cubes(reports: DataFrame, most_km: float) -> DataFrame:
    """The storm of each cube, named by one of its cubes: cube, component."""
    # A link is at most sqrt(3) sides long, so it ends at most two cubes away on each axis. An area also gets
    # the first two cubes, and the first day, of those that follow it; so some area holds both ends of any link.
    day = F.unix_date("cube.date")
    spans = {"date": (day, 1, AREA_DAYS)} | {axis: (F.col(f"cube.{axis}"), 2, AREA_CUBES) for axis in AXES}
    areas, shared = reports, F.lit(False)
    for name, (place, reach, size) in spans.items():
        first, last = (F.floor(at / size).cast("int") for at in (place - reach, place))
        areas, shared = areas.withColumn(f"area_{name}", F.explode(F.sequence(first, last))), shared | (first < last)
    joined = areas.select(
        *[f"area_{name}" for name in CUBE], day.alias("day"), *[F.col(f"cube.{axis}").alias(f"cube_{axis}") for axis in AXES],
        *AXES, shared.alias("shared"),
    )
    chord = 2 * math.sin(most_km / EARTH_RADIUS_KM / 2)
    ends = [f"{end}_{name} int" for end in ("a", "b") for name in CUBE]
    joined = joined.groupBy(*[f"area_{name}" for name in CUBE]).applyInArrow(
        lambda rows: join_cubes(rows, chord), ", ".join([*ends, "shared boolean"])
    )
    cube = lambda end: F.struct(F.date_from_unix_date(f"{end}_date").alias("date"), *[F.col(f"{end}_{x}").alias(x) for x in AXES])
    joined = stored(joined.select(cube("a").alias("a"), cube("b").alias("b"), "shared"), "joined-cubes")
    storms = connected_components(joined.where("shared").select("a", "b"))
    return (
        joined.groupBy(F.col("a").alias("cube")).agg(F.min("b").alias("node"))
        .join(storms, "node", "left")
        .select("cube", F.coalesce("component", "node").alias("component"))
    )


def join_cubes(reports: pa.Table, chord: float) -> pa.Table:
    """Each cube (a) of one area with the first cube (b) that links between the area's reports join it to.

    Reports are linked if the straight line between them is at most ``chord`` radii long.
    """
    places = np.stack([reports[axis].to_numpy() for axis in AXES], 1)
    spots = np.stack([reports[name].to_numpy() for name in ("day", *[f"cube_{axis}" for axis in AXES])], 1).astype(np.int64)
    # Cubes become numbers in which a step along an axis is always the same, with room for two steps around.
    least = spots.min(0) - 2
    room = spots.max(0) + 3 - least
    steps = np.array([room[1] * room[2] * room[3], room[2] * room[3], room[3], 1])
    numbers = (spots - least) @ steps
    order = np.argsort(numbers, kind="stable")
    cubes, starts, sizes = np.unique(numbers[order], return_index=True, return_counts=True)
    spots, shared, places = spots[order[starts]], reports["shared"].to_numpy()[order[starts]], places[order]

    # The cube at the same place on the next day needs no comparison; the others follow from near to far.
    storm = np.arange(len(cubes))
    a, b = steps_between(cubes, steps[:1])
    storm = joined(storm, a, b)
    around = [by for by in product((0, 1), *[range(-2, 3)] * 3) if by > (0, 0, 0, 0) and by != (1, 0, 0, 0)]
    around = np.array(sorted(around, key=lambda by: sum(x * x for x in by[1:]))) @ steps
    at_once = max(1, COMPARED_PAIRS // len(cubes))
    for first in range(0, len(around), at_once):
        a, b = steps_between(cubes, around[first : first + at_once])
        while len(a):
            apart = storm[a] != storm[b]
            a, b = a[apart], b[apart]
            stop = max(1, np.searchsorted(np.cumsum(sizes[a] * sizes[b]), COMPARED_PAIRS, "right"))
            near = linked(places, starts, sizes, a[:stop], b[:stop], chord)
            storm = joined(storm, a[:stop][near], b[:stop][near])
            a, b = a[stop:], b[stop:]
    ends = [*spots.T, *spots[storm].T]
    names = [f"{end}_{name}" for end in ("a", "b") for name in CUBE]
    return pa.table([*[pa.array(c.astype(np.int32)) for c in ends], pa.array(shared)], [*names, "shared"])


def steps_between(cubes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in the sorted numbers ``cubes`` that lie one of ``steps`` apart, by step."""
    wanted = cubes + steps[:, None]
    found = np.minimum(np.searchsorted(cubes, wanted), len(cubes) - 1)
    step, a = np.nonzero(cubes[found] == wanted)
    return a, found[step, a]


def linked(places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, chord: float) -> np.ndarray:
    """Which of the pairs of cubes ``a`` and ``b`` hold two reports within ``chord``, by their numbers."""
    pairs = sizes[a] * sizes[b]
    pair = np.repeat(np.arange(len(a)), pairs)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    one, two = starts[a][pair] + place // sizes[b][pair], starts[b][pair] + place % sizes[b][pair]
    return np.unique(pair[((places[one] - places[two]) ** 2).sum(1) <= chord**2])


def joined(storm: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``storm`` (each cube's first one) after the storms of cubes ``a`` and ``b`` are joined."""
    while (storm[a] != storm[b]).any():
        least = np.minimum(storm[a], storm[b])
        storm = storm.copy()
        np.minimum.at(storm, storm[a], least)
        np.minimum.at(storm, storm[b], least)
        while (storm[storm] != storm).any():
            storm = storm[storm]
    return storm
