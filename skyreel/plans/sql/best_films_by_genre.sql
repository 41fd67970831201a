-- best_films_by_genre: DuckDB statement of what the query returns, over the tables as views.
WITH pf AS (
  SELECT movie_id, count(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS n, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS a FROM film_ratings
  GROUP BY movie_id HAVING count(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) >= 50
), g AS (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM films WHERE genres IS NOT NULL),
r AS (
  SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY pf.a DESC, g.movie_id) AS INTEGER) AS rank,
         g.movie_id AS movieId, g.title, pf.n, pf.a AS avg_rating
  FROM g JOIN pf ON g.movie_id = pf.movie_id
)
SELECT * FROM r WHERE rank <= 3
