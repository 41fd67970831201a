-- genre_average_rating: DuckDB statement of what the query returns, over the tables as views.
WITH g AS (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM films WHERE genres IS NOT NULL)
SELECT g.genre, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS avg_rating
FROM g JOIN film_ratings r ON g.movie_id = r.movie_id GROUP BY g.genre
