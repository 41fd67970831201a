"""Film rankings and rating statistics, in DataFrame and SQL forms.

``films`` has ``movie_id``, ``title``, ``genres`` (pipe-separated); ``ratings`` has ``user_id``,
``movie_id``, ``rating`` (text) and ``rated_at`` (epoch seconds). A rating's *value* is its
text read as a finite decimal number (see :func:`skyreel.functions.rating_value`).

The DataFrame forms count ratings whose text is not NULL; the SQL forms count rating rows.
Rankings take the top ``k`` before looking up titles, so a ranked film missing from the
catalogue leaves fewer rows; ties go to the lower film id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreel.functions.films import DECIMAL_PATTERN, VALID_RATINGS, genre_tokens, rating_value, release_year
from skyreel.sources.tables import stored


def _value() -> Column:
    """The numeric value of the ``rating`` text column."""
    return rating_value("rating")


def _ratio(s: Column, n: Column) -> Column:
    return F.when(n > 0, s / n)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: ``rating_cnt`` (ratings with text) and ``avg_rating`` (mean of values)."""
    return ratings.groupBy(F.col("movie_id").alias("movieId")).agg(
        F.count("rating").alias("rating_cnt"), F.avg(_value()).alias("avg_rating")
    )


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per film: ``rating_count``, the ratings whose text is not NULL (malformed text counted)."""
    return ratings.groupBy(F.col("movie_id").alias("movieId")).agg(F.count("rating").alias("rating_count"))


def explode_genres(films: DataFrame) -> DataFrame:
    """One row per film and genre token, with its 1-based position. NULL genres give no row."""
    return films.select("movie_id", F.posexplode(genre_tokens("genres")).alias("position", "genre")).select(
        "movie_id", (F.col("position") + 1).cast("int").alias("position"), "genre"
    )


def film_genres(films: DataFrame) -> DataFrame:
    """(movie_id, genre) for every genre token of every film."""
    return films.select("movie_id", F.explode(genre_tokens("genres")).alias("genre"))


def join_genre_ratings(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rating event and genre of the rated film (inner many-to-many join).

    This is the row-level form; :func:`genre_average_rating` reduces ratings per film first,
    which gives the same means while shuffling films instead of events.
    """
    return movie_genres.join(ratings, "movie_id")


def filter_min_ratings(stats: DataFrame, min_ratings: int = 5000, count_col: str = "rating_cnt") -> DataFrame:
    """Films with at least ``min_ratings`` ratings."""
    return stats.where(F.col(count_col) >= min_ratings)


def _per_film_values(ratings: DataFrame) -> DataFrame:
    """Per film: sum and count of rating values and number of rating rows (map-side combined)."""
    return ratings.groupBy("movie_id").agg(
        F.sum(_value()).alias("_v_sum"), F.count(_value()).alias("_v_n"), F.count(F.lit(1)).alias("_rows")
    )


def genre_average_rating(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre, each rating counted once per genre of its film.

    Ratings are reduced to one row per film before the many-to-many join with genres, so the
    join and the final shuffle handle films, not rating events. Genres whose films have rating
    rows but no values get a NULL mean; genres without rating rows are absent.
    """
    per_film = _per_film_values(ratings)
    return (
        film_genres(films)
        .join(per_film, "movie_id")
        .groupBy("genre")
        .agg(_ratio(F.sum("_v_sum"), F.sum("_v_n")).alias("avg_rating"))
    )


def attach_titles(ranked: DataFrame, films: DataFrame, rank_col: str = "_rank") -> DataFrame:
    """Inner join of ranked films to their titles, in rank order; unknown ids drop out."""
    titles = films.select(F.col("movie_id").alias("movieId"), "title")
    return ranked.join(titles, "movieId").orderBy(rank_col)


def _top_k(stats: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a TakeOrderedAndProject), with their rank."""
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))


def best_films(films: DataFrame, ratings: DataFrame, min_ratings: int = 5000, k: int = 10) -> DataFrame:
    """Top ``k`` films by mean rating among films with at least ``min_ratings`` ratings."""
    stats = filter_min_ratings(movie_rating_stats(ratings), min_ratings)
    top = _top_k(stats, [F.col("avg_rating").desc_nulls_last(), F.col("movieId").asc()], k)
    return attach_titles(top, films).select("movieId", "title", "avg_rating")


def most_rated_films(films: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` films by number of ratings with text."""
    top = _top_k(movie_rating_counts(ratings), [F.col("rating_count").desc(), F.col("movieId").asc()], k)
    return attach_titles(top, films).select("movieId", "title", "rating_count")


# --- SQL forms --------------------------------------------------------------------------------

RATING_VALUE_SQL = (
    f"CASE WHEN trim(rating) RLIKE r'{DECIMAL_PATTERN}' THEN try_cast(trim(rating) AS DOUBLE) END"
)

BEST_FILMS_SQL = f"""
WITH stats AS (
  SELECT movie_id, count(*) AS rating_cnt, avg({RATING_VALUE_SQL}) AS avg_rating
  FROM {{ratings}} GROUP BY movie_id
  HAVING count(*) >= {{min_ratings}}
), ranked AS (
  SELECT movie_id, avg_rating FROM stats
  ORDER BY avg_rating DESC NULLS LAST, movie_id LIMIT {{k}}
)
SELECT r.movie_id AS movieId, f.title, r.avg_rating AS avgRating
FROM ranked r JOIN {{films}} f ON r.movie_id = f.movie_id
ORDER BY r.avg_rating DESC NULLS LAST, r.movie_id
"""

GENRE_AVERAGE_RATING_SQL = f"""
WITH per_film AS (
  SELECT movie_id, sum({RATING_VALUE_SQL}) AS v_sum, count({RATING_VALUE_SQL}) AS v_n
  FROM {{ratings}} GROUP BY movie_id
), genres AS (
  SELECT movie_id, genre FROM {{films}}
  LATERAL VIEW explode(split(genres, '[|]', -1)) g AS genre
)
SELECT g.genre AS genres, CASE WHEN sum(p.v_n) > 0 THEN sum(p.v_sum) / sum(p.v_n) END AS avgRating
FROM genres g JOIN per_film p ON g.movie_id = p.movie_id
GROUP BY g.genre
"""

MOST_RATED_FILMS_SQL = """
WITH counts AS (
  SELECT movie_id, count(*) AS rating_cnt FROM {ratings} GROUP BY movie_id
), ranked AS (
  SELECT movie_id, rating_cnt FROM counts
  ORDER BY rating_cnt DESC, movie_id LIMIT {k}
)
SELECT r.movie_id AS movieId, f.title, r.rating_cnt AS ratingCnt
FROM ranked r JOIN {films} f ON r.movie_id = f.movie_id
ORDER BY r.rating_cnt DESC, r.movie_id
"""


def best_films_sql(films: DataFrame, ratings: DataFrame, min_ratings: int = 5000, k: int = 10) -> DataFrame:
    """SQL form of :func:`best_films`; the threshold counts all rating rows."""
    return ratings.sparkSession.sql(
        BEST_FILMS_SQL, films=films, ratings=ratings, min_ratings=int(min_ratings), k=int(k)
    )


def genre_average_rating_sql(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """SQL form of :func:`genre_average_rating`, columns ``genres`` and ``avgRating``."""
    return ratings.sparkSession.sql(GENRE_AVERAGE_RATING_SQL, films=films, ratings=ratings)


def most_rated_films_sql(films: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """SQL form of :func:`most_rated_films`, ranked by all rating rows."""
    return ratings.sparkSession.sql(MOST_RATED_FILMS_SQL, films=films, ratings=ratings, k=int(k))


# --- further rating statistics ----------------------------------------------------------------


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, rows with a value, mean value, distinct films, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(_value()).alias("valid"),
        F.avg(_value()).alias("avg_rating"),
        F.countDistinct("movie_id").alias("distinct_films"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def top_raters(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rating rows, ties to the lower id."""
    return (
        ratings.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("ratings"))
        .orderBy(F.col("ratings").desc(), F.col("user_id").asc())
        .limit(k)
    )


def genre_rating_counts(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: ratings with text, distinct raters and distinct films among its rating rows.

    Ratings are first reduced to one row per (film, user), so the genre join for the raters sees pairs,
    not events; films and ratings are counted from one row per film.
    """
    pairs = stored(ratings.groupBy("movie_id", "user_id").agg(F.count("rating").alias("_n")), "raters")
    genres = film_genres(films)
    raters = genres.join(pairs, "movie_id").groupBy("genre").agg(F.count_distinct("user_id").alias("raters"))
    per_film = pairs.groupBy("movie_id").agg(F.sum("_n").alias("_n"))
    totals = (
        genres.join(per_film, "movie_id")
        .groupBy("genre")
        .agg(F.sum("_n").alias("ratings"), F.count_distinct("movie_id").alias("films"))
    )
    return totals.join(raters, "genre").select("genre", "ratings", "raters", "films")


# Ratings of a film are added up in spans of so many seconds, so that no task has to order all of them.
SPAN = 30 * 86_400


def film_mean_before_rating(ratings: DataFrame) -> DataFrame:
    """Every rating row with its film's mean rating as it stood just before.

    ``prior_ratings`` counts the film's rows with a value and a strictly smaller ``rated_at``, and
    ``prior_avg`` is their mean (null without any), so later ratings never change a row. Totals of whole
    spans of time are added up per film; only within a span are the rows themselves ordered.
    """
    span = F.floor(F.col("rated_at") / SPAN)
    rows = ratings.withColumns({"_value": _value(), "_span": span})
    totals = {"n": F.count("_value"), "sum": F.sum("_value")}
    earlier = Window.partitionBy("movie_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        rows.groupBy("movie_id", "_span")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select("movie_id", "_span", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    )
    within = Window.partitionBy("movie_id", "_span").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    own = {f"_own_{name}": F.coalesce(total.over(within), F.lit(0)) for name, total in totals.items()}
    n, total = F.col("_n") + F.col("_own_n"), F.col("_sum") + F.col("_own_sum")
    return (
        rows.withColumns(own)
        .join(spans, ["movie_id", "_span"])
        .select(*ratings.columns, n.alias("prior_ratings"), F.when(n > 0, total / n).alias("prior_avg"))
    )


def best_films_by_genre(films: DataFrame, ratings: DataFrame, k: int = 3, min_values: int = 50) -> DataFrame:
    """Per genre, the ``k`` best-rated listed films among films with ``min_values`` values."""
    per_film = (
        ratings.groupBy(F.col("movie_id"))
        .agg(F.count(_value()).alias("n"), F.avg(_value()).alias("avg_rating"))
        .where(F.col("n") >= min_values)
    )
    candidates = films.select("movie_id", "title", F.explode(genre_tokens("genres")).alias("genre")).join(
        per_film, "movie_id"
    )
    w = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre", "rank", F.col("movie_id").alias("movieId"), "title", "n", "avg_rating")
    )


def films_by_release_year(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year (from the title; NULL when absent): films, rating values and their mean."""
    per_film = _per_film_values(ratings)
    return (
        films.select("movie_id", release_year("title").alias("year"))
        .join(per_film, "movie_id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum("_v_n"), F.lit(0)).cast("bigint").alias("ratings"),
            _ratio(F.sum("_v_sum"), F.sum("_v_n")).alias("avg_rating"),
        )
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per calendar month (yyyy-MM, UTC) of rating time: rows, rows with a value, mean value."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    return ratings.groupBy(F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(_value()).alias("valid"), F.avg(_value()).alias("avg_rating")
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows and share of all rows per rating value ('4.0'), plus 'null' and 'invalid' buckets."""
    bucket = (
        F.when(F.col("rating").isNull(), F.lit("null"))
        .when(_value().isNull(), F.lit("invalid"))
        .otherwise(F.format_string("%.1f", _value()))
    )
    counts = ratings.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    # The total row count is one number (answered from Parquet metadata for a plain scan).
    total = ratings.count()
    share = F.col("rows") / F.lit(total) if total else F.lit(None).cast("double")
    return counts.select("bucket", "rows", share.alias("share"))


RATING_CHECKS = ("no_rating", "bad_rating", "out_of_range", "unknown_film")


def rating_checks(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating row with ``reason``: the failed checks joined by ',' (empty when it passes)."""
    listed = films.select("movie_id", F.lit(True).alias("_listed"))
    joined = ratings.join(listed, "movie_id", "left")
    fails = [
        F.when(F.col("rating").isNull(), F.lit("no_rating")),
        F.when(F.col("rating").isNotNull() & _value().isNull(), F.lit("bad_rating")),
        F.when(_value().isNotNull() & ~_value().isin(*VALID_RATINGS), F.lit("out_of_range")),
        F.when(F.col("_listed").isNull(), F.lit("unknown_film")),
    ]
    return joined.select("user_id", "movie_id", "rating", "rated_at", F.concat_ws(",", *fails).alias("reason"))


def split_ratings(films: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rating rows, failing rows with their reasons)."""
    checked = rating_checks(films, ratings)
    clean = checked.where(F.col("reason") == "").drop("reason")
    rejected = checked.where(F.col("reason") != "")
    return clean, rejected


def film_rating_drift(ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Per film and calendar year (UTC) of rating time: ratings, their mean, and its change from
    the year before, where both years have at least ``min_ratings`` rating values.

    Ratings are reduced to one row per film and year before the window compares years.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")))
    value = rating_value("rating")
    yearly = (
        ratings.groupBy(F.col("movie_id").alias("movieId"), year.alias("year"))
        .agg(F.count(value).alias("ratings"), F.avg(value).alias("avg_rating"))
        .where(F.col("ratings") >= min_ratings)
    )
    by_year = Window.partitionBy("movieId").orderBy("year")
    return (
        yearly.withColumns({"before": F.lag("year").over(by_year), "earlier": F.lag("avg_rating").over(by_year)})
        .where(F.col("before") == F.col("year") - 1)
        .select("movieId", "year", "ratings", "avg_rating", (F.col("avg_rating") - F.col("earlier")).alias("change"))
    )
