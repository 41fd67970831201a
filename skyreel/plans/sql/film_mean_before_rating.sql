-- film_mean_before_rating: DuckDB statement of what the query returns, over the tables as views.
WITH valued AS (
  SELECT *, CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    THEN CAST(trim(rating, ' ') AS DOUBLE) END AS value
  FROM film_ratings
)
SELECT user_id, movie_id, rating, rated_at, count(value) OVER earlier AS prior_ratings, avg(value) OVER earlier AS prior_avg
FROM valued
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
