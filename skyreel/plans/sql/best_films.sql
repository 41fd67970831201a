-- best_films: DuckDB statement of what the query returns, over the tables as views.
WITH s AS (
  SELECT movie_id, count(rating) AS cnt, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS a
  FROM film_ratings GROUP BY movie_id HAVING count(rating) >= 5000
), t AS (SELECT * FROM s ORDER BY a DESC NULLS LAST, movie_id LIMIT 10)
SELECT t.movie_id AS movieId, f.title, t.a AS avg_rating
FROM t JOIN films f ON t.movie_id = f.movie_id
ORDER BY t.a DESC NULLS LAST, t.movie_id
