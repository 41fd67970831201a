-- rating_value_histogram: DuckDB statement of what the query returns, over the tables as views.
WITH b AS (
  SELECT CASE WHEN rating IS NULL THEN 'null' WHEN (CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) IS NULL THEN 'invalid'
              ELSE printf('%.1f', CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) END AS bucket
  FROM film_ratings
)
SELECT bucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket
