"""How far a film's mean rating depends on which users happened to rate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.functions.films import rating_value
from skyreel.sources.tables import stored

USERS_PER_GROUP = 50_000
USERS_AT_ONCE = 5_000


def _chances(users: int) -> np.ndarray:
    """Chance that a user is drawn at most 0, 1, 2, ... times in ``users`` draws from as many users."""
    chance = (1 - 1 / users) ** users
    chances = [chance]
    for times in range(1, min(users, 20)):
        chance *= (users - times + 1) / times / max(users - 1, 1)
        chances.append(chance)
    return np.cumsum(chances) if users > 1 else np.array([0.0])


def draws(keys: np.ndarray, users: int, drawings: int) -> np.ndarray:
    """How often each drawing takes each user, a row per user; it depends on the user's key alone."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, drawings + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    # The finishing steps of the SplitMix64 generator spread every bit of the sum over the result.
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_chances(users), uniform, side="right").astype(float)


def film_mean_confidence(
    ratings: DataFrame, min_ratings: int = 50, drawings: int = 500, confidence: float = 0.95
) -> DataFrame:
    """Per film with ``min_ratings`` rating values: movie_id, ratings, avg_rating, and low and high, between
    which its mean lies in ``confidence`` of all drawings of users.

    A drawing takes as many users as there are, with replacement, each with all their ratings. A hash of user
    and drawing says how often a user is taken, so one pass serves all drawings and a rerun on
    the same rows gives the same result. How often one user is taken doesn't depend on the others, so a drawing's
    size varies slightly around the number of users.

    A film's users are split into groups of bounded size. Each group sends on one sum and count per drawing.
    """
    users = ratings.select("user_id").distinct().count()
    value = rating_value("rating")
    per_user = stored(
        ratings.where(value.isNotNull())
        .groupBy("movie_id", F.xxhash64("user_id").alias("user"))
        .agg(F.sum(value).alias("total"), F.count(value).alias("ratings")),
        "user-film-ratings",
    )
    films = per_user.groupBy("movie_id").agg(
        F.sum("ratings").alias("ratings"),
        (F.sum("total") / F.sum("ratings")).alias("avg_rating"),
        F.ceil(F.count(F.lit(1)) / USERS_PER_GROUP).alias("groups"),
    )
    films = stored(films.where(F.col("ratings") >= min_ratings), "rated-films")

    def drawn_sums(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("user")
        sums = np.zeros((2, drawings))
        for start in range(0, len(group), USERS_AT_ONCE):
            part = group.iloc[start : start + USERS_AT_ONCE]
            sums += part[["total", "ratings"]].to_numpy(float).T @ draws(part["user"].to_numpy(), users, drawings)
        return pd.DataFrame({"movie_id": [group["movie_id"].iloc[0]], "totals": [sums[0]], "counts": [sums[1]]})

    def bounds(groups: pd.DataFrame) -> pd.DataFrame:
        totals, counts = groups["totals"].sum(), groups["counts"].sum()
        means = totals[counts > 0] / counts[counts > 0]
        tail = (1 - confidence) / 2
        low, high = np.quantile(means, [tail, 1 - tail]) if len(means) else (math.nan, math.nan)
        return pd.DataFrame({"movie_id": [groups["movie_id"].iloc[0]], "low": [low], "high": [high]})

    grouped = per_user.join(films.select("movie_id", "groups"), "movie_id").select(
        "movie_id", F.expr("pmod(xxhash64(user), groups)").alias("group"), "user", "total", "ratings"
    )
    sums = grouped.groupBy("movie_id", "group").applyInPandas(
        drawn_sums, "movie_id long, totals array<double>, counts array<double>"
    )
    ranges = sums.groupBy("movie_id").applyInPandas(bounds, "movie_id long, low double, high double")
    return films.join(ranges, "movie_id").select("movie_id", "ratings", "avg_rating", "low", "high")
