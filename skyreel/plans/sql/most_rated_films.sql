-- most_rated_films: DuckDB statement of what the query returns, over the tables as views.
WITH t AS (
  SELECT movie_id, count(rating) AS cnt FROM film_ratings GROUP BY movie_id
  ORDER BY cnt DESC, movie_id LIMIT 10
)
SELECT t.movie_id AS movieId, f.title, t.cnt AS rating_count
FROM t JOIN films f ON t.movie_id = f.movie_id
ORDER BY t.cnt DESC, t.movie_id
