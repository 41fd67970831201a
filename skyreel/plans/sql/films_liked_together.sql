-- films_liked_together: DuckDB statement of what the query returns, over the tables as views.
WITH likes AS (
  SELECT DISTINCT user_id, movie_id FROM film_ratings SEMI JOIN films USING (movie_id)
  WHERE CASE WHEN regexp_full_match(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(rating) AS DOUBLE) END BETWEEN 4 AND 5
), fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT a.movie_id AS m, b.movie_id AS c, count(*) AS shared_users
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 10
), scored AS (
  SELECT m, c, shared_users, shared_users / (x.n + y.n - shared_users) AS similarity
  FROM pairs JOIN fans x ON x.movie_id = m JOIN fans y ON y.movie_id = c
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY m ORDER BY similarity DESC, c) AS INTEGER) AS rank FROM scored
)
SELECT m AS movieId, rank, c AS companionId, title AS companionTitle, shared_users, similarity
FROM ranked JOIN films ON films.movie_id = c WHERE rank <= 10
