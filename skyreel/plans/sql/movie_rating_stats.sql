-- movie_rating_stats: DuckDB statement of what the query returns, over the tables as views.
SELECT movie_id AS movieId, count(rating) AS rating_cnt, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS avg_rating
FROM film_ratings GROUP BY movie_id
