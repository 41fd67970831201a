-- user_rating_stats: DuckDB statement of what the query returns, over the tables as views.
SELECT user_id, count(*) AS ratings, count(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS valid, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS avg_rating,
       count(DISTINCT movie_id) AS distinct_films, min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM film_ratings GROUP BY user_id
