"""Sessions of activity: a user's events without a longer pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Longest pause within a session, in seconds.
GAP = 86_400
SESSION = ("user_id", "started_at", "ended_at", "ratings", "films")


def session_parts(ratings: DataFrame, gap: int = GAP) -> DataFrame:
    """Parts of sessions: a user's ratings within one stretch of ``gap`` seconds, with their films.

    Events in one such stretch always belong to one session, so however many ratings a user has,
    what later steps see of them is bounded by their active days. ``films`` lists distinct ids.
    """
    stretch = F.floor(F.col("rated_at") / gap)
    return (
        ratings.groupBy("user_id", stretch)
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.count("*").alias("ratings"),
            F.collect_set("movie_id").alias("films"),
        )
        .select(*SESSION)
    )


def join_sessions(parts: DataFrame, gap: int = GAP, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Sessions from parts of them, in any number and order; sessions are parts of themselves.

    A part belongs to the session before it unless it starts more than ``gap`` seconds after that one
    ended. ``also_by`` names further columns that depend on the user only, and keeps them.
    """
    user = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(user.rowsBetween(Window.unboundedPreceding, -1))
    is_new = (F.col("started_at") - ended > gap).cast("int")
    numbered = parts.withColumn("new", F.coalesce(is_new, F.lit(0))).withColumn("session", F.sum("new").over(user))
    return (
        numbered.groupBy("user_id", *also_by, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("ratings").alias("ratings"),
            F.array_distinct(F.flatten(F.collect_list("films"))).alias("films"),
        )
        .select(*SESSION, *also_by)
    )


def rating_sessions(ratings: DataFrame, gap: int = GAP) -> DataFrame:
    """Every user's sessions: user_id, started_at, ended_at, ratings (rows) and films (distinct)."""
    return count_films(join_sessions(session_parts(ratings, gap), gap))


def count_films(sessions: DataFrame) -> DataFrame:
    return sessions.select(*SESSION[:-1], F.size("films").cast("long").alias("films"))
