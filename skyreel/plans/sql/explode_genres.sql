-- explode_genres: DuckDB statement of what the query returns, over the tables as views.
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM films WHERE genres IS NOT NULL
