"""Dated history of where each station reported from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.geo import great_circle_km
from skyreel.operators.quality import CATCH_ALL_STATION


def station_position_history(observations: DataFrame) -> DataFrame:
    """One row per station and period at one position: station, valid_from, valid_to, latitude, longitude,
    days_reported and moved_km, the distance from the period before.

    A day's position is that of its row received last (ties: greatest latitude, then longitude). Unreported
    days don't end a period, and the last one is open (null valid_to), so periods neither overlap nor leave
    gaps. The catch-all code is no single place and is left out, as are rows without a date or position.
    Rows are reduced to one per station and day before the windows order them.
    """
    placed = observations.where(F.col("station") != CATCH_ALL_STATION).dropna(subset=["date"])
    placed = placed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    last = F.max(F.struct("received_at", "latitude", "longitude")).alias("last")
    days = placed.groupBy("station", "date").agg(last).select("station", "date", "last.latitude", "last.longitude")

    by_date = Window.partitionBy("station").orderBy("date")
    position = F.struct("latitude", "longitude")
    moved = (~position.eqNullSafe(F.lag(position).over(by_date))).cast("int")
    periods = (
        days.withColumn("moved", moved)
        .withColumn("period", F.sum("moved").over(by_date))
        .groupBy("station", "period")
        .agg(
            F.min("date").alias("valid_from"),
            F.first("latitude").alias("latitude"),
            F.first("longitude").alias("longitude"),
            F.count(F.lit(1)).alias("days_reported"),
        )
    )
    in_order = Window.partitionBy("station").orderBy("valid_from")
    return (
        periods.withColumn("before_lat", F.lag("latitude").over(in_order))
        .withColumn("before_lon", F.lag("longitude").over(in_order))
        .select(
            "station",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
            "latitude",
            "longitude",
            "days_reported",
            great_circle_km("before_lat", "before_lon", "latitude", "longitude").alias("moved_km"),
        )
    )
