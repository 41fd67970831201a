-- films_by_release_year: DuckDB statement of what the query returns, over the tables as views.
WITH f AS (
  SELECT movie_id, CAST(NULLIF(regexp_extract(rtrim(title), '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS year
  FROM films
), v AS (SELECT movie_id, CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END AS v FROM film_ratings)
SELECT f.year, count(DISTINCT f.movie_id) AS films, count(v.v) AS ratings, avg(v.v) AS avg_rating
FROM f LEFT JOIN v ON f.movie_id = v.movie_id GROUP BY f.year
