-- film_ratings_report: DuckDB statement of what the query returns, over the tables as views.
WITH best AS (
WITH s AS (
  SELECT movie_id, count(*) AS cnt, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS a
  FROM film_ratings GROUP BY movie_id HAVING count(*) >= 5000
), t AS (SELECT * FROM s ORDER BY a DESC NULLS LAST, movie_id LIMIT 10)
SELECT t.movie_id AS movieId, f.title, t.a AS avgRating
FROM t JOIN films f ON t.movie_id = f.movie_id
ORDER BY t.a DESC NULLS LAST, t.movie_id
), genre AS (
WITH g AS (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM films WHERE genres IS NOT NULL)
SELECT g.genre AS genres, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS avgRating
FROM g JOIN film_ratings r ON g.movie_id = r.movie_id GROUP BY g.genre
), most AS (
WITH t AS (
  SELECT movie_id, count(*) AS cnt FROM film_ratings GROUP BY movie_id
  ORDER BY cnt DESC, movie_id LIMIT 10
)
SELECT t.movie_id AS movieId, f.title, t.cnt AS ratingCnt
FROM t JOIN films f ON t.movie_id = f.movie_id
ORDER BY t.cnt DESC, t.movie_id
)
SELECT 'best' AS result, movieId, title, CAST(NULL AS VARCHAR) AS genre,
       CAST(CAST(avgRating AS VARCHAR) AS DECIMAL(10,2)) AS value FROM best
UNION ALL
SELECT 'genre', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), genres,
       CAST(CAST(avgRating AS VARCHAR) AS DECIMAL(10,2)) FROM genre
UNION ALL
SELECT 'most', movieId, title, CAST(NULL AS VARCHAR), CAST(ratingCnt AS DECIMAL(10,2)) FROM most
