-- movie_rating_counts: DuckDB statement of what the query returns, over the tables as views.
SELECT movie_id AS movieId, count(rating) AS rating_count FROM film_ratings GROUP BY movie_id
