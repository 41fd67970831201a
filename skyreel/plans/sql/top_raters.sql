-- top_raters: DuckDB statement of what the query returns, over the tables as views.
SELECT user_id, count(*) AS ratings FROM film_ratings GROUP BY user_id
ORDER BY ratings DESC, user_id LIMIT 10
