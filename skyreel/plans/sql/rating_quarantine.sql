-- rating_quarantine: DuckDB statement of what the query returns, over the tables as views.
WITH j AS (
  SELECT r.*, CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END AS v, f.movie_id IS NOT NULL AS listed
  FROM film_ratings r LEFT JOIN films f ON r.movie_id = f.movie_id
), c AS (
  SELECT user_id, movie_id, rating, rated_at,
         concat_ws(',',
           CASE WHEN rating IS NULL THEN 'no_rating' END,
           CASE WHEN rating IS NOT NULL AND v IS NULL THEN 'bad_rating' END,
           CASE WHEN v IS NOT NULL AND v NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'out_of_range' END,
           CASE WHEN NOT listed THEN 'unknown_film' END) AS reason
  FROM j
)
SELECT * FROM c WHERE reason <> ''
