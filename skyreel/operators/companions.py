"""Films liked by the same users.

Films are dealt to blocks. One task counts, for two blocks, how many users like both films of each pair, and
keeps each film's best companions only, so pairs that few users share never leave it. It gets every user's
likes as two lists: a user who likes thousands of films never turns into millions of rows, and every user counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.films import rating_value
from skyreel.sources.tables import stored

# Films lie in at least LEAST_BLOCKS blocks; a block's films have up to about BLOCK_USERS users who like them,
# each counted once per film.
LEAST_BLOCKS, BLOCK_USERS = 8, 2_000_000
# Films counted at once against another block, and likes looked up for them (more only if one film needs more).
BLOCK_FILMS, COUNTED_LIKES = 128, 1 << 21
# Pairs kept before they are cut down to each film's best.
KEPT_PAIRS = 1 << 22

COMPANIONS = "movieId long, companionId long, shared_users long, similarity double"


def likes(films: DataFrame, ratings: DataFrame, least_rating: float = 4.0) -> DataFrame:
    """Each listed film and user who rated it from ``least_rating`` to 5 at least once."""
    liked = ratings.where(rating_value("rating").between(least_rating, 5.0)).select("user_id", "movie_id").distinct()
    return liked.join(films.select("movie_id"), "movie_id", "leftsemi")


def best_companions(pairs: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` most similar companions of each film; ``pairs`` are film, companion, shared users, similarity."""
    film, companion, _, similarity = pairs
    order = np.lexsort((companion, -similarity, film))
    starts = np.flatnonzero(np.diff(film[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return [column[order[place < k]] for column in pairs]


def companions_of_blocks(users: pa.Table, films: pa.Table, k: int, min_shared: int) -> pa.Table:
    """Best companions that films of two blocks find in the other one.

    ``users`` has a row per user with the films liked in each block, ``films`` the blocks' films and their fans.
    """
    films = films.sort_by("movie_id")
    ids, fans = films["movie_id"].to_numpy(), films["fans"].to_numpy()
    one_block = len(users) > 0 and users["left"][0] == users["right"][0]
    row, left = flat(users["left_films"], ids)
    _, right = flat(users["right_films"], ids)
    liked = np.diff(offsets(users["right_films"]))
    first = np.cumsum(liked) - liked
    # Films of the right block get numbers of their own, to count in a small matrix.
    others, right = np.unique(right, return_inverse=True)
    order = np.argsort(left, kind="stable")
    row, left = row[order], left[order]
    own, starts = np.unique(left, return_index=True)
    ends = np.append(starts[1:], len(left))
    work = np.append(0, np.cumsum(liked[row]))
    found, mirrored = [], []
    start = 0
    while start < len(own):
        most = np.searchsorted(work[ends], work[starts[start]] + COUNTED_LIKES, "right")
        stop = max(start + 1, min(most, start + BLOCK_FILMS))
        rows, part = row[starts[start] : ends[stop - 1]], left[starts[start] : ends[stop - 1]]
        size = liked[rows]
        place = np.arange(size.sum()) + np.repeat(first[rows] - np.cumsum(size) + size, size)
        cell = np.repeat(np.searchsorted(own[start:stop], part) * len(others), size) + right[place]
        shared = np.bincount(cell, minlength=(stop - start) * len(others))
        cell = np.flatnonzero(shared >= min_shared)
        a, b, shared = own[start + cell // len(others)], others[cell % len(others)], shared[cell]
        pairs = [c[a != b] for c in (a, b, shared, shared / (fans[a] + fans[b] - shared))]
        found.append(best_companions(pairs, k))
        if not one_block:
            mirrored.append([pairs[1], pairs[0], *pairs[2:]])
            if sum(len(p[0]) for p in mirrored) > KEPT_PAIRS:
                mirrored = [best_companions([np.concatenate(c) for c in zip(*mirrored)], k)]
        start = stop
    if mirrored:
        found.append(best_companions([np.concatenate(c) for c in zip(*mirrored)], k))
    film, companion, shared, similarity = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, int)] * 4
    return pa.table(
        {"movieId": ids[film], "companionId": ids[companion], "shared_users": shared, "similarity": similarity.astype(float)}
    )


def offsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Where each list starts among the values of all, and where the last one ends."""
    sizes = lists.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def flat(lists: pa.ChunkedArray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each value in ``lists``, and its place in the sorted ``ids``."""
    values = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), np.diff(offsets(lists))), np.searchsorted(ids, values)


def similar_films(liked: DataFrame, fans: DataFrame, k: int, min_shared: int) -> DataFrame:
    """For each film and block of films, its up to ``k`` most similar films there; see ``COMPANIONS``.

    A like is sent to one task per block at most, and only if its user likes a film of that block.
    """
    total = fans.agg(F.sum("fans")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, total // BLOCK_USERS + 1)
    block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    by_user = (
        liked.repartition("user_id")
        .groupBy("user_id", block.alias("block"))
        .agg(F.collect_list("movie_id").alias("films"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("block", "films")).alias("lists"))
    )
    users = (
        by_user.select("lists", F.explode("lists").alias("l"))
        .select("l", F.explode("lists").alias("r"))
        .where("l.block <= r.block")
        .select(
            F.col("l.block").alias("left"), F.col("r.block").alias("right"),
            F.col("l.films").alias("left_films"), F.col("r.films").alias("right_films"),
        )
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    catalogue = fans.select("movie_id", "fans", block.alias("block"), other.alias("other")).select(
        "movie_id", "fans", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    pair = ["left", "right"]
    return (
        users.groupBy(*pair)
        .cogroup(catalogue.groupBy(*pair))
        .applyInArrow(lambda u, f: companions_of_blocks(u, f, k, min_shared), COMPANIONS)
    )


def films_liked_together(films: DataFrame, ratings: DataFrame, k: int = 10, min_shared: int = 10) -> DataFrame:
    """Up to ``k`` companions of each film: those most similar by the users who like them.

    Similarity is the number of users liking both films over those liking at least one; pairs with
    fewer than ``min_shared`` common users don't count. Ties go to the lower id. Returns movieId, rank,
    companionId, companionTitle, shared_users and similarity.
    """
    liked = stored(likes(films, ratings), "likes")
    # A film with fewer fans than that has no companions.
    fans = stored(liked.groupBy("movie_id").agg(F.count("*").alias("fans")).where(F.col("fans") >= min_shared), "fans")
    best_first = Window.partitionBy("movieId").orderBy(F.col("similarity").desc(), "companionId")
    return (
        similar_films(liked.join(fans, "movie_id", "leftsemi"), fans, k, min_shared)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .join(films.select(F.col("movie_id").alias("companionId"), F.col("title").alias("companionTitle")), "companionId")
        .select("movieId", "rank", "companionId", "companionTitle", "shared_users", "similarity")
    )
