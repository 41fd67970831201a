-- ratings_by_month: DuckDB statement of what the query returns, over the tables as views.
SELECT strftime(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS rows, count(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS valid, avg(CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END) AS avg_rating
FROM film_ratings GROUP BY 1
