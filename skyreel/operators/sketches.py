"""Approximate answers in bounded memory: distinct counts, heavy hitters and quantiles.

Sketches give the estimate; where an answer must be exact for small groups, the groups the
sketch marks as small are recounted exactly, so no group is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.geo import region_of_coordinates
from skyreel.functions.weather import MISSING_TEMP, fahrenheit_to_celsius, masked
from skyreel.operators.weather import season
from skyreel.sources.tables import stored

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_counts(
    df: DataFrame,
    groups: Sequence[str],
    item: str,
    out: str,
    rsd: float = DISTINCT_RSD,
    exact_up_to: int = 100,
) -> DataFrame:
    """Estimated distinct ``item`` per group, exact for groups with at most ``exact_up_to``.

    Every group whose sketch estimate is at most twice ``exact_up_to`` is recounted exactly from
    its distinct (group, item) pairs; at that size the sketch error is far below the margin, so
    every group that is truly small is recounted.
    """
    groups = list(groups)
    # One row per group: kept so that the small-group selection and the answer share one pass.
    est = stored(df.groupBy(*groups).agg(F.approx_count_distinct(item, rsd).alias("_est")), "estimates")
    small = est.where(F.col("_est") <= 2 * exact_up_to).select(*[F.col(g).alias(f"_s_{g}") for g in groups])
    in_small = [F.col(g).eqNullSafe(F.col(f"_s_{g}")) for g in groups]
    exact = (
        df.join(small, in_small, "left_semi")
        .select(*groups, item)
        .distinct()
        .groupBy(*[F.col(g).alias(f"_x_{g}") for g in groups])
        .agg(F.count(item).alias("_exact"))
    )
    same = [F.col(g).eqNullSafe(F.col(f"_x_{g}")) for g in groups]
    return est.join(exact, same, "left").select(*groups, F.coalesce("_exact", "_est").alias(out))


def distinct_raters_per_film(ratings: DataFrame) -> DataFrame:
    """Estimated number of distinct users per film (exact up to 100)."""
    r = ratings.select(F.col("movie_id").alias("movieId"), "user_id")
    return approx_distinct_counts(r, ["movieId"], "user_id", "raters")


def distinct_stations_per_region(observations: DataFrame) -> DataFrame:
    """Estimated number of distinct station codes reporting from each region (exact up to 100)."""
    r = observations.select(region_of_coordinates("latitude", "longitude").alias("Region"), "station")
    return approx_distinct_counts(r, ["Region"], "station", "stations")


def frequent_films(ratings: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Films with at least ``share`` of all rating rows, with their counts.

    A frequent-items sketch (bounded by 1 / support counters) proposes candidates at the lower
    support ``share * slack``, which misses no film at or above ``share``. One more pass counts
    all rows and the rows of each candidate (at most about 1 / (share * slack) ids, so they are
    a literal list) in a single aggregation.
    """
    support = share * slack
    candidates = [int(c) for c in ratings.stat.freqItems(["movie_id"], support).first()[0] if c is not None]
    candidate = F.when(F.col("movie_id").isin(candidates), F.col("movie_id")) if candidates else F.lit(None)
    counts = ratings.groupBy(candidate.cast("bigint").alias("movieId")).agg(F.count(F.lit(1)).alias("est_count"))
    # A handful of rows: one per candidate plus one for all other films.
    total = F.sum("est_count").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("movieId").isNotNull() & (F.col("est_count") >= F.lit(share) * F.col("_total")))
        .select("movieId", "est_count")
    )


def temperature_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of real Celsius readings per region and season.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at most
    rows / ``accuracy``.
    """
    values = observations.select(
        region_of_coordinates("latitude", "longitude").alias("Region"),
        season().alias("Season"),
        fahrenheit_to_celsius(masked("temp", MISSING_TEMP)).alias("_c"),
    ).where(F.col("_c").isNotNull())
    q = F.percentile_approx("_c", [0.5, 0.9], accuracy)
    return (
        values.groupBy("Region", "Season")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("Region", "Season", "rows", F.col("_q")[0].alias("median_c"), F.col("_q")[1].alias("p90_c"))
    )
