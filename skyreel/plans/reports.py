"""The weather report and the film ratings report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.functions.geo import REGION_BOXES, UNKNOWN_REGION, relabel_regions
from skyreel.operators import films as film_ops
from skyreel.operators import weather as w
from skyreel.sources.keyed import publish_keyed_table, upsert_statement
from skyreel.sources.tables import new_work_dir, stored

WEATHER_RESULTS = (
    "global_average_temperature",
    "temperature_by_season",
    "station_season_report",
    "region_season_temperature",
    "weather_event_counts",
)


def weather_report(
    observations: DataFrame, output_dir: str, report_limit: int | None = None, labels: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Enrich the observations once and publish the five weather results as tables.

    The enriched rows feed one aggregation per station group and season; that aggregate is
    stored on shared storage and every result derives from it, so the observations are
    scanned and shuffled once and all five results come from the same reading. Each result is
    written to ``<output_dir>/<name>``; the returned DataFrames read those tables back.
    ``labels`` renames the regions (see :func:`skyreel.functions.geo.relabel_regions`). Fails when a
    required column is absent.
    """
    w.require_columns(observations)
    boxes, unknown = relabel_regions(labels) if labels else (REGION_BOXES, UNKNOWN_REGION)
    enriched = w.enrich_observations(observations.select(*w.REQUIRED_COLUMNS))
    groups = stored(w.station_season_groups(enriched), "station-groups")
    stats = w.stats_from_groups(groups)
    results = {
        "global_average_temperature": w.global_average_from_groups(groups),
        "temperature_by_season": w.season_average_from_groups(groups),
        "station_season_report": w.station_season_report(stats, report_limit, boxes, unknown),
        "region_season_temperature": w.region_season_mean(stats, "Avg_Temp_Celsius", boxes, unknown),
        "weather_event_counts": w.event_counts_from_groups(groups),
    }
    spark = observations.sparkSession

    def publish(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.schema(df.schema).parquet(path)

    # The five writes are independent jobs over the shared aggregate; submitting them from
    # separate threads lets Spark's scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        out = dict(pool.map(publish, results.items()))
    # Sorted results are read back in their written order only within a file; keep the order.
    out["station_season_report"] = w.in_report_order(out["station_season_report"])
    out["temperature_by_season"] = out["temperature_by_season"].orderBy("Season")
    out["region_season_temperature"] = out["region_season_temperature"].orderBy(
        F.col("Region").asc_nulls_first(), F.col("Season").asc_nulls_first()
    )
    return out


# Stored record types of the published film results: (table, key, value column, value type).
FILM_TABLES = {
    "best": ("ten_movies_averagerating", "movieId", "avgRating"),
    "genre": ("genres_average_rating", "genres", "avgRating"),
    "most": ("ten_most_rated_films", "movieId", "ratingCnt"),
}
TEXT_LIMIT = 100
VALUE_TYPE = "decimal(10,2)"


# Column types of those tables where they differ from the results' own.
STORED_TYPES = {"movieId": "int", "ratingCnt": "int"}


def conform_result(df: DataFrame, value: str, text_cols: tuple[str, ...] = ()) -> DataFrame:
    """Cast ``value`` to decimal(10,2) (half away from zero) and flag rows breaking the record
    types: a NULL in any column, or text longer than 100 characters. ``_problem`` is NULL for
    conforming rows."""
    problems = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in df.columns]
    problems += [F.when(F.length(c) > TEXT_LIMIT, F.lit(f"{c} longer than {TEXT_LIMIT}")) for c in text_cols]
    return df.withColumn(value, F.col(value).cast(VALUE_TYPE)).withColumn(
        "_problem", F.concat_ws("; ", *problems)
    ).withColumn("_problem", F.when(F.col("_problem") != "", F.col("_problem")))


def ratings_report(films: DataFrame, ratings: DataFrame, min_ratings: int = 5000, k: int = 10) -> dict[str, DataFrame]:
    """The three film results in SQL form, conformed to their stored types, without publishing:
    ``best`` (movieId, title, avgRating), ``genre`` (genres, avgRating) and ``most`` (movieId,
    title, ratingCnt), each with ``_problem`` naming any broken type (NULL when conforming)."""
    return {
        "best": conform_result(film_ops.best_films_sql(films, ratings, min_ratings, k), "avgRating", ("title",)),
        "genre": conform_result(film_ops.genre_average_rating_sql(films, ratings), "avgRating", ("genres",)),
        "most": conform_result(film_ops.most_rated_films_sql(films, ratings, k), "ratingCnt", ("title",)),
    }


class ValidationError(ValueError):
    """Raised when results break their stored types; nothing has been published."""


def film_ratings_report(
    films: DataFrame,
    ratings: DataFrame,
    output_dir: str,
    min_ratings: int = 5000,
    k: int = 10,
    updated_at=None,
) -> DataFrame:
    """Best films, genre averages and most-rated films (SQL forms), conformed to their stored
    types, validated, then upserted into three keyed tables under ``output_dir``.

    Rows breaking the types (NULL value, title over 100 characters) fail the run before any result
    is published; all of them are written to a table of rejects that the error names. Keys from earlier runs stay. Returns the three
    results stacked: result, movieId, title, genre, value.
    """
    results = ratings_report(films, ratings, min_ratings, k)
    best, genre, most = results["best"], results["genre"], results["most"]
    stacked = (
        best.select(F.lit("best").alias("result"), "movieId", "title", F.lit(None).cast("string").alias("genre"),
                    F.col("avgRating").alias("value"), "_problem")
        .unionByName(genre.select(F.lit("genre").alias("result"), F.lit(None).cast("bigint").alias("movieId"),
                                  F.lit(None).cast("string").alias("title"), F.col("genres").alias("genre"),
                                  F.col("avgRating").alias("value"), "_problem"))
        .unionByName(most.select(F.lit("most").alias("result"), "movieId", "title",
                                 F.lit(None).cast("string").alias("genre"),
                                 F.col("ratingCnt").cast(VALUE_TYPE).alias("value"), "_problem"))
    )
    stacked = stored(stacked, "film-results")
    rejects = stacked.where(F.col("_problem").isNotNull())
    kinds = [f"{r['_problem']} ({r['count']})" for r in rejects.groupBy("_problem").count().collect()]
    if kinds:
        folder = new_work_dir(films.sparkSession, "film-rejects")
        rejects.write.parquet(folder)
        raise ValidationError(f"results break their stored types, nothing published: {'; '.join(kinds)}; see {folder}")
    stamp = F.lit(updated_at).cast("timestamp") if updated_at is not None else F.current_timestamp()
    for result, (table, key, value) in FILM_TABLES.items():
        part = stacked.where(F.col("result") == result)
        if result == "genre":
            batch = part.select(F.col("genre").alias("genres"), F.col("value").alias(value))
        else:
            batch = part.select("movieId", "title", F.col("value").alias(value))
        batch = batch.withColumns({c: F.col(c).cast(t) for c, t in STORED_TYPES.items() if c in batch.columns})
        publish_keyed_table(batch.withColumn("update_time", stamp), f"{output_dir.rstrip('/')}/{table}", [key])
    return stacked.drop("_problem")


def publish_film_results(
    films: DataFrame,
    ratings: DataFrame,
    url: str,
    properties: dict[str, str],
    run_sql: Callable[[str], None],
    min_ratings: int = 5000,
    k: int = 10,
) -> None:
    """Upsert the best films, genre means and most-rated films into their database tables.

    URL, credentials and the connection behind ``run_sql`` are the caller's. All three results are staged
    before the first table changes, so a row that breaks the stored types, or a failed write, leaves
    every table as it was. Each table then changes through a single statement.
    """
    statements = []
    for result, rows in ratings_report(films, ratings, min_ratings, k).items():
        table, key, value = FILM_TABLES[result]
        problem = F.concat(F.lit(f"row breaks the types of {table}: "), F.col("_problem"))
        checked = F.when(F.col("_problem").isNull(), F.col(key)).otherwise(F.raise_error(problem).cast(rows.schema[key].dataType))
        batch = rows.withColumn(key, checked).drop("_problem")
        batch = batch.withColumns({c: F.col(c).cast(t) for c, t in STORED_TYPES.items() if c in batch.columns})
        batch = batch.withColumn("update_time", F.current_timestamp())
        batch.write.jdbc(url, f"{table}_staging", mode="overwrite", properties=properties)
        statements.append(upsert_statement(url, table, f"{table}_staging", batch.columns, [key]))
    for statement in statements:
        run_sql(statement)
