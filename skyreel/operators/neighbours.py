"""Suspect temperatures: each station-day compared with the same day at the nearest stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreel.operators.weather import station_day_temperature
from skyreel.sources.tables import stored

# Sides of the cubes in which neighbours are sought, on a sphere of radius 1; the last holds all of it.
CUBE_SIDES = (0.03, 0.3, 2.56)


def _half_chord_squared(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """The haversine of the angle between two places in radians; it grows with their distance."""
    across = F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((F.col(other_lon) - F.col(lon)) / 2), F.lit(2))
    return F.pow(F.sin((F.col(other_lat) - F.col(lat)) / 2), F.lit(2)) + across


def _cube(side: float) -> list[Column]:
    """The cube that holds a place given as lat and lon in radians."""
    axes = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    return [F.floor(axis / side).alias(name) for axis, name in zip(axes, "xyz")]


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other stations nearest to each by great-circle distance: station, neighbour.

    Ties go to the lower code; stations without a valid position take no part. Each station looks in
    its own cube and those around it. That settles it if the last of its ``k`` neighbours is no further
    away than a cube's side; the others go on to larger cubes. No step compares all stations.
    """
    placed = stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    places = stored(
        placed.select("station", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon")), "places"
    )
    # Of many stations at one position, only the first k and the station itself can be needed.
    at_position = Window.partitionBy("lat", "lon").orderBy("station")
    candidates = places.withColumn("n", F.row_number().over(at_position)).where(F.col("n") <= k + 1)
    by_distance = Window.partitionBy("station").orderBy("distance", "neighbour")
    waiting, found = places, []
    for side in CUBE_SIDES:
        others = candidates.select(
            F.col("station").alias("neighbour"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), *_cube(side)
        )
        looking = waiting.select("station", "lat", "lon", *_cube(side))
        for axis in "xyz":
            looking = looking.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        near = stored(
            looking.join(others, ["x", "y", "z"])
            .where("station != neighbour")
            .select("station", "neighbour", _half_chord_squared("lat", "lon", "other_lat", "other_lon").alias("distance"))
            .withColumn("n", F.row_number().over(by_distance))
            .where(F.col("n") <= k),
            "near-stations",
        )
        if side == CUBE_SIDES[-1]:
            found.append(near)
            break
        settled = near.where((F.col("n") == k) & (F.col("distance") < (side / 2) ** 2)).select("station")
        found.append(near.join(settled, "station", "leftsemi"))
        waiting = stored(waiting.join(settled, "station", "leftanti"), "places-left")
    return reduce(DataFrame.unionByName, found).select("station", "neighbour")


def neighbour_deviations(observations: DataFrame, stations: DataFrame, k: int = 5, min_neighbours: int = 3) -> DataFrame:
    """Each station-day's mean Celsius against that of its neighbours on the same day.

    Only days on which at least ``min_neighbours`` of the ``k`` neighbours report are judged. Returns
    station, date, value_c, neighbours, expected_c and deviation_c.
    """
    days = stored(station_day_temperature(observations), "station-days")
    others = days.select(F.col("station").alias("neighbour"), "date", F.col("value_c").alias("other_c"))
    expected = (
        nearest_stations(stations, k)
        .join(others, "neighbour")
        .groupBy("station", "date")
        .agg(F.count("*").cast("int").alias("neighbours"), F.avg("other_c").alias("expected_c"))
        .where(F.col("neighbours") >= min_neighbours)
    )
    return days.join(expected, ["station", "date"]).select(
        "station", "date", "value_c", "neighbours", "expected_c", (F.col("value_c") - F.col("expected_c")).alias("deviation_c")
    )


def temperature_neighbour_check(
    observations: DataFrame, stations: DataFrame, k: int = 5, min_neighbours: int = 3, most_degrees: float = 10.0
) -> DataFrame:
    """The :func:`neighbour_deviations` of over ``most_degrees``."""
    deviations = neighbour_deviations(observations, stations, k, min_neighbours)
    return deviations.where(F.abs(F.round("deviation_c", 6)) > most_degrees)
