-- latest_user_ratings: DuckDB statement of what the query returns, over the tables as views.
SELECT user_id, movie_id, rating, rated_at FROM film_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1
