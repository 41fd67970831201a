-- film_rating_drift: DuckDB statement of what the query returns, over the tables as views.
WITH y AS (
  SELECT movie_id, year(to_timestamp(rated_at) AT TIME ZONE 'UTC')::INT AS year, count(*) AS ratings,
         avg(trim(rating)::DOUBLE) AS avg_rating
  FROM film_ratings WHERE regexp_full_match(trim(rating), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  GROUP BY 1, 2 HAVING count(*) >= 50
)
SELECT movie_id AS "movieId", y.year, y.ratings, y.avg_rating, y.avg_rating - p.avg_rating AS change
FROM y JOIN y p USING (movie_id) WHERE p.year = y.year - 1
