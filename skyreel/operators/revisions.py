"""How published monthly means change as late and corrected observations arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.geo import region_of_coordinates
from skyreel.functions.weather import celsius_or_null
from skyreel.operators.quality import CATCH_ALL_STATION


def _next_month(day: Column) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def monthly_report_revisions(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temperature per region and month as every monthly publication stated it.

    Publications happen at 00:00 UTC on each first of a month and know what was received before. Of a
    station's day they count the row received last (ties: greatest temp); months that have not ended by then
    wait. Stations are averaged first, then regions. Returns published_at, Region, month,
    station_days, avg_temp_c and revision, the change since the publication before (null if it had none).

    Only changes are carried from step to step: a day is taken out of the publication in which its correction
    appears and put in anew, so the work grows with the rows received, not with rows times publications.
    """
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    last_publication = observations.agg(F.max(_next_month(received)).alias("last_publication"))
    known = observations.where(F.col("date").isNotNull() & F.col("received_at").isNotNull())
    # A row first counts once it is known and its month has ended.
    versions = (
        known.where(F.col("station") != CATCH_ALL_STATION)
        .groupBy("station", "date", F.greatest(_next_month(received), _next_month(F.col("date"))).alias("published"))
        .agg(F.max(F.struct("received_at", "temp")).alias("last"))
        .select("station", "date", "published", celsius_or_null("last.temp").alias("value"))
    )
    earlier = F.lag("value").over(Window.partitionBy("station", "date").orderBy("published"))
    month_changes = (
        versions.withColumn("earlier", earlier)
        .groupBy("station", F.trunc("date", "month").alias("month"), "published")
        .agg(
            F.sum(F.coalesce("value", F.lit(0.0)) - F.coalesce("earlier", F.lit(0.0))).alias("total"),
            F.sum(F.col("value").isNotNull().cast("long") - F.col("earlier").isNotNull().cast("long")).alias("days"),
        )
    )
    in_order = Window.partitionBy("station", "month").orderBy("published")
    days = F.sum("days").over(in_order)
    means = month_changes.select(
        "station", "month", "published", "days", F.when(days > 0, F.sum("total").over(in_order) / days).alias("mean")
    )
    before = F.lag("mean").over(in_order)
    regions = stations.select("station", region_of_coordinates("latitude", "longitude").alias("Region"))
    region_changes = (
        means.withColumn("before", before)
        .join(regions.where(F.col("Region").isNotNull()), "station")
        .groupBy("Region", "month", "published")
        .agg(
            F.sum("days").alias("days"),
            F.sum(F.coalesce("mean", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))).alias("means"),
            F.sum(F.col("mean").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("stations"),
        )
    )
    # Each state holds until the month before the next change, or until the last publication.
    by_publication = Window.partitionBy("Region", "month").orderBy("published")
    states = region_changes.select(
        "Region",
        "month",
        "published",
        F.sum("days").over(by_publication).alias("station_days"),
        (F.sum("means").over(by_publication) / F.nullif(F.sum("stations").over(by_publication), F.lit(0))).alias("avg_temp_c"),
        F.add_months(F.lead("published").over(by_publication), -1).alias("until"),
    )
    until = F.coalesce("until", "last_publication")
    publications = (
        states.join(F.broadcast(last_publication))  # one row
        .where(F.col("published") <= until)
        .withColumn("published", F.explode(F.sequence("published", until, F.expr("interval 1 month"))))
        .where(F.col("published") <= F.col("last_publication"))
    )
    change = F.round(F.col("avg_temp_c") - F.lag("avg_temp_c").over(by_publication), 6)
    return (
        publications.withColumn("revision", change)
        .where(F.col("station_days") > 0)
        .select(
            F.timestamp_seconds(F.unix_date("published").cast("long") * 86400).alias("published_at"),
            "Region",
            "month",
            "station_days",
            "avg_temp_c",
            "revision",
        )
    )
