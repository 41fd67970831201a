"""Film jobs over a folder of Parquet tables (``films``, ``film_ratings``). Each takes
``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreel.operators import films as f
from skyreel.operators import sketches
from skyreel.plans.reports import film_ratings_report as run_film_ratings_report
from skyreel.sources.keyed import publish_keyed_table
from skyreel.sources.tables import FILM_RATINGS, FILMS, new_work_dir, read_table


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILMS)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILM_RATINGS)


def movie_rating_stats(spark, tables_dir):
    """Ratings with text and mean rating value per film."""
    return f.movie_rating_stats(_ratings(spark, tables_dir))


def movie_rating_counts(spark, tables_dir):
    """Ratings with text per film."""
    return f.movie_rating_counts(_ratings(spark, tables_dir))


def explode_genres(spark, tables_dir):
    """One row per film and genre token, with its position."""
    return f.explode_genres(_films(spark, tables_dir))


def genre_average_rating(spark, tables_dir):
    """Mean rating per genre, each rating counted once per genre of its film."""
    return f.genre_average_rating(_films(spark, tables_dir), _ratings(spark, tables_dir))


def genre_average_rating_sql(spark, tables_dir):
    """SQL form of the mean rating per genre."""
    return f.genre_average_rating_sql(_films(spark, tables_dir), _ratings(spark, tables_dir))


def best_films(spark, tables_dir):
    """Top ten films by mean rating among films with at least 5000 ratings."""
    return f.best_films(_films(spark, tables_dir), _ratings(spark, tables_dir))


def best_films_sql(spark, tables_dir):
    """SQL form of the best films; the threshold counts all rating rows."""
    return f.best_films_sql(_films(spark, tables_dir), _ratings(spark, tables_dir))


def most_rated_films(spark, tables_dir):
    """Top ten films by ratings with text."""
    return f.most_rated_films(_films(spark, tables_dir), _ratings(spark, tables_dir))


def most_rated_films_sql(spark, tables_dir):
    """SQL form of the most-rated films, counting all rating rows."""
    return f.most_rated_films_sql(_films(spark, tables_dir), _ratings(spark, tables_dir))


def user_rating_stats(spark, tables_dir):
    """Per user: rows, rows with a value, mean value, distinct films, active period."""
    return f.user_rating_stats(_ratings(spark, tables_dir))


def top_raters(spark, tables_dir):
    """The ten users with the most rating rows."""
    return f.top_raters(_ratings(spark, tables_dir))


def genre_rating_counts(spark, tables_dir):
    """Per genre: ratings with text, distinct raters and distinct films."""
    return f.genre_rating_counts(_films(spark, tables_dir), _ratings(spark, tables_dir))


def best_films_by_genre(spark, tables_dir):
    """Per genre, the three best-rated films with at least 50 rating values."""
    return f.best_films_by_genre(_films(spark, tables_dir), _ratings(spark, tables_dir))


def films_by_release_year(spark, tables_dir):
    """Films, rating values and mean rating per release year from the title."""
    return f.films_by_release_year(_films(spark, tables_dir), _ratings(spark, tables_dir))


def ratings_by_month(spark, tables_dir):
    """Rows, rows with a value and mean rating per month of rating time."""
    return f.ratings_by_month(_ratings(spark, tables_dir))


def rating_value_histogram(spark, tables_dir):
    """Rows and share per rating value, with 'null' and 'invalid' buckets."""
    return f.rating_value_histogram(_ratings(spark, tables_dir))


def rating_quarantine(spark, tables_dir):
    """Write clean ratings and rejected ratings (with reasons); return the rejected rows."""
    clean, rejected = f.split_ratings(_films(spark, tables_dir), _ratings(spark, tables_dir))
    out = new_work_dir(spark, "rating-quarantine")
    clean.write.parquet(f"{out}/clean")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def latest_user_ratings(spark, tables_dir):
    """Write the latest rating per (user, film) as a keyed table and return it."""
    out = new_work_dir(spark, "latest-ratings")
    ratings = _ratings(spark, tables_dir).select("user_id", "movie_id", "rating", "rated_at")
    return publish_keyed_table(ratings, out, ["user_id", "movie_id"], order_by="rated_at", latest_wins=True)


def approx_distinct_raters_per_film(spark, tables_dir):
    """Estimated distinct raters per film, exact for films with few raters."""
    return sketches.distinct_raters_per_film(_ratings(spark, tables_dir))


def approx_frequent_films(spark, tables_dir):
    """Films with at least one percent of all rating rows, with their counts."""
    return sketches.frequent_films(_ratings(spark, tables_dir))


def film_ratings_report(spark, tables_dir):
    """Best films, genre means and most-rated films, conformed and published."""
    out = new_work_dir(spark, "film-report")
    return run_film_ratings_report(_films(spark, tables_dir), _ratings(spark, tables_dir), out)


def publish_results_to_database(spark, tables_dir):
    """Publish the best films twice in a row into an empty keyed table; return its rows.

    The keyed table is a versioned Parquet table under the shared folder; use
    :func:`skyreel.sources.keyed.publish_jdbc` for a database table.
    """
    from skyreel.plans.reports import conform_result

    table = new_work_dir(spark, "ten-movies-averagerating")
    ranked = f.best_films_sql(_films(spark, tables_dir), _ratings(spark, tables_dir))
    best = conform_result(ranked, "avgRating", ("title",))
    best = best.withColumn(
        "avgRating",
        F.when(F.col("_problem").isNull(), F.col("avgRating")).otherwise(
            F.raise_error(F.concat(F.lit("row breaks the table types: "), F.col("_problem"))).cast("decimal(10,2)")
        ),
    ).drop("_problem")
    for _ in range(2):
        current = publish_keyed_table(best.withColumn("update_time", F.current_timestamp()), table, ["movieId"])
    return current.select("movieId", "title", "avgRating")



def rating_prediction_model(spark, tables_dir):
    """Predict each active user's latest valid rating from a model trained on the rest; the
    trained model is kept under the shared folder for later scoring."""
    from skyreel.operators.models import predict_latest_ratings

    return predict_latest_ratings(_ratings(spark, tables_dir), model_path=new_work_dir(spark, "rating-model"))


def user_film_recommendations(spark, tables_dir):
    """Ten best unrated films per user, by the user's own taste and by what all users like."""
    from skyreel.operators.recommendations import recommend_films

    return recommend_films(_ratings(spark, tables_dir), _films(spark, tables_dir))


def film_rating_drift(spark, tables_dir):
    """Change of each film's mean rating from one year to the next."""
    return f.film_rating_drift(_ratings(spark, tables_dir))


def films_liked_together(spark, tables_dir):
    """Ten films most often liked by the same users, for each film."""
    from skyreel.operators.companions import films_liked_together as liked_together

    return liked_together(_films(spark, tables_dir), _ratings(spark, tables_dir))


def film_mean_before_rating(spark, tables_dir):
    """Every rating with its film's mean just before it, for models that must not look ahead."""
    return f.film_mean_before_rating(_ratings(spark, tables_dir))


def film_mean_confidence(spark, tables_dir):
    """Each film's mean rating and the range in which it lies when other users are drawn."""
    from skyreel.operators.confidence import film_mean_confidence as confidence

    return confidence(_ratings(spark, tables_dir))
