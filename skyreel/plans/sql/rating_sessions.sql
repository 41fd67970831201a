-- rating_sessions: DuckDB statement of what the query returns, over the tables as views.
WITH marked AS (
  SELECT user_id, movie_id, rated_at,
    CASE WHEN rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 86400 THEN 1 ELSE 0 END AS new
  FROM film_ratings
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM marked
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings, count(DISTINCT movie_id) AS films
FROM numbered GROUP BY user_id, session
