"""Scattered station temperatures turned into a regular daily grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.geo import EARTH_RADIUS_KM, great_circle_km
from skyreel.operators.weather import station_day_temperature
from skyreel.sources.tables import stored

GRID_SCHEMA = "cell_latitude double, cell_longitude double, stations int, temp_c double, date date"


def _cells_in_reach(stations: DataFrame, degrees: int, most_km: float) -> DataFrame:
    """Every station with each cell whose centre it can reach, numbered from the nearest: cell_latitude,
    cell_longitude, station, distance, nth. Ties go to the lower station code.

    A station meets only the rows of cells within its reach north and south, so its number of cells is bounded.
    """
    reach = math.degrees(most_km / EARTH_RADIUS_KM)
    rows, columns = 180 // degrees, 360 // degrees
    first = F.greatest(F.floor((F.col("latitude") + 90 - reach) / degrees), F.lit(0))
    last = F.least(F.floor((F.col("latitude") + 90 + reach) / degrees), F.lit(rows - 1))
    placed = stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    near = (
        placed.select("station", "latitude", "longitude", F.explode(F.sequence(first, last)).alias("row"))
        .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
        .withColumn("cell_latitude", (F.col("row") + 0.5) * degrees - 90)
        .withColumn("cell_longitude", (F.col("column") + 0.5) * degrees - 180)
        .withColumn("distance", great_circle_km("latitude", "longitude", "cell_latitude", "cell_longitude"))
        .where(F.col("distance") <= most_km)
    )
    from_nearest = Window.partitionBy("cell_latitude", "cell_longitude").orderBy("distance", "station")
    return near.select(
        "cell_latitude", "cell_longitude", "station", "distance", F.row_number().over(from_nearest).alias("nth")
    )


def daily_temperature_grid(
    observations: DataFrame,
    stations: DataFrame,
    folder: str,
    degrees: int = 5,
    k: int = 8,
    most_km: float = 1000.0,
    first_sought: int = 24,
) -> DataFrame:
    """Write and return the mean Celsius of every cell and date: date, cell_latitude, cell_longitude,
    stations, temp_c.

    A cell's value is the mean of the ``k`` nearest stations that report on the date and lie within ``most_km``
    of its centre, weighted by 1 / distance² (at least 1 km). Cells without such a station have no row. The
    table in ``folder`` has one folder per date, so reading a date opens that one alone. ``degrees`` divides 180.

    Each cell first asks its ``first_sought`` nearest stations. Only dates on which fewer than ``k`` of them
    report go on to the cell's other stations, so dense areas don't multiply the rows.
    """
    days = stored(station_day_temperature(observations), "station-days")
    reach = stored(_cells_in_reach(stations, degrees, most_km), "cells-in-reach")
    cell_day = ["date", "cell_latitude", "cell_longitude"]
    nearest = Window.partitionBy(*cell_day).orderBy("nth")

    def reporting(pairs: DataFrame) -> DataFrame:
        return pairs.join(days, "station").select(*cell_day, "nth", "distance", "value_c")

    near = reporting(reach.where(F.col("nth") <= first_sought))
    near = stored(near.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k).drop("n"), "near-values")
    # A date on which none of the first stations reports is short as well, so dates are counted out, not in.
    full = near.groupBy(*cell_day).count().where(F.col("count") == k).select(*cell_day)
    far = reporting(reach.where(F.col("nth") > first_sought)).join(full, cell_day, "leftanti")
    chosen = near.unionByName(far).withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k)

    weight = 1 / F.pow(F.greatest("distance", F.lit(1.0)), F.lit(2))
    cells = chosen.groupBy(*cell_day).agg(
        F.count(F.lit(1)).cast("int").alias("stations"), (F.sum(weight * F.col("value_c")) / F.sum(weight)).alias("temp_c")
    )
    cells.repartition("date").write.partitionBy("date").parquet(folder)
    written = observations.sparkSession.read.schema(GRID_SCHEMA).parquet(folder)
    return written.select(*cell_day, "stations", "temp_c")
