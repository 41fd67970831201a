-- wettest_stations: DuckDB statement of what the query returns, over the tables as views.
SELECT station, count(*) AS rows, sum(prcp) AS total_prcp
FROM observations
WHERE prcp IS NOT NULL AND prcp <> 99.99
GROUP BY station ORDER BY total_prcp DESC, station LIMIT 10
