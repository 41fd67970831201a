"""Placing coordinates in caller-supplied rectangles (countries) and continental regions.

Rectangles may overlap; the one with the lowest priority value wins. The point-in-rectangle
join is an equi-join on whole-degree grid cells followed by the exact bounds check, so its cost
is proportional to points plus covered cells, never points times rectangles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.functions.geo import REGION_BOXES, region_of_coordinates
from skyreel.functions.weather import MISSING_TEMP, fahrenheit_to_celsius, masked
from skyreel.operators.weather import season
from skyreel.sources.tables import stored

CELL_DEGREES = 1.0


def _box_cells(boxes: DataFrame, priority: str, cell: float) -> DataFrame:
    """One row per rectangle and grid cell it touches: priority, bounds and cell."""
    return boxes.select(
        F.col(priority).alias("_priority"),
        F.col("lat_min").alias("_lat_min"),
        F.col("lat_max").alias("_lat_max"),
        F.col("lon_min").alias("_lon_min"),
        F.col("lon_max").alias("_lon_max"),
        F.explode(F.sequence(F.floor(F.col("lat_min") / cell), F.floor(F.col("lat_max") / cell))).alias("_clat"),
    ).withColumn(
        "_clon",
        F.explode(F.sequence(F.floor(F.col("_lon_min") / cell), F.floor(F.col("_lon_max") / cell))),
    )


def locate_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    values: tuple[str, ...] = ("country", "country_name"),
    priority: str = "box_id",
    latitude: str = "latitude",
    longitude: str = "longitude",
    cell: float = CELL_DEGREES,
) -> DataFrame:
    """Attach to each row of ``points`` the ``values`` of the highest-priority box holding it.

    ``boxes`` has ``lat_min``, ``lat_max``, ``lon_min``, ``lon_max`` (inclusive degrees), the
    ``priority`` column (lower wins, unique) and the ``values`` columns. Rows outside every box,
    or with a NULL or NaN coordinate, get NULL values. ``points`` keeps its rows and row count.

    Distinct points meet the boxes' grid cells in an equi-join, the exact bounds are checked,
    and the lowest priority per point is a plain hash aggregate; the values are then looked up
    by priority.
    """
    lat, lon = F.col(latitude), F.col(longitude)
    valid = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    distinct_points = (
        points.where(valid)
        .select(latitude, longitude)
        .distinct()
        .withColumn("_clat", F.floor(lat / cell))
        .withColumn("_clon", F.floor(lon / cell))
    )
    cells = _box_cells(boxes, priority, cell)
    inside = (
        lat.between(F.col("_lat_min"), F.col("_lat_max"))
        & lon.between(F.col("_lon_min"), F.col("_lon_max"))
    )
    winners = (
        distinct_points.join(cells, ["_clat", "_clon"])
        .where(inside)
        .groupBy(latitude, longitude)
        .agg(F.min("_priority").alias("_priority"))
    )
    labels = boxes.select(F.col(priority).alias("_priority"), *values)
    best = winners.join(labels, "_priority").drop("_priority")
    return points.join(best, [latitude, longitude], "left")


def locate_country(stations: DataFrame, country_areas: DataFrame) -> DataFrame:
    """Country and country name of each distinct station home position, NULL pairs included."""
    pairs = stations.select("latitude", "longitude").distinct()
    return locate_in_boxes(pairs, country_areas).select("latitude", "longitude", "country", "country_name")


def region_of_points(observations: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """Continental region of every distinct (latitude, longitude) pair, NULLs included."""
    return (
        observations.select("latitude", "longitude")
        .distinct()
        .withColumn("Region", region_of_coordinates("latitude", "longitude", boxes))
    )


def country_season_temperature(observations: DataFrame, country_areas: DataFrame) -> DataFrame:
    """Row count and mean Celsius of real readings per country and season of each observation.

    Observations are read once and reduced to sums per (position, season); that table is stored,
    and only its distinct positions enter the rectangle join.
    """
    t = fahrenheit_to_celsius(masked("temp", MISSING_TEMP))
    per_position = observations.groupBy("latitude", "longitude", season().alias("Season")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(t).alias("_t_sum"), F.count(t).alias("_t_n")
    )
    placed = locate_in_boxes(stored(per_position, "positions"), country_areas, values=("country",))
    return placed.groupBy("country", "Season").agg(
        F.sum("rows").alias("rows"),
        F.when(F.sum("_t_n") > 0, F.sum("_t_sum") / F.sum("_t_n")).alias("Avg_Temp_Celsius"),
    )
