-- genre_rating_counts: DuckDB statement of what the query returns, over the tables as views.
WITH g AS (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM films WHERE genres IS NOT NULL)
SELECT g.genre, count(r.rating) AS ratings, count(DISTINCT r.user_id) AS raters, count(DISTINCT r.movie_id) AS films
FROM g JOIN film_ratings r ON g.movie_id = r.movie_id GROUP BY g.genre
