-- station_coverage: DuckDB statement of what the query returns, over the tables as views.
SELECT station, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CASE WHEN min(date) IS NOT NULL THEN count(DISTINCT date) END AS days,
       CASE WHEN min(date) IS NOT NULL THEN count(DISTINCT date) / (max(date) - min(date) + 1) END AS coverage
FROM observations GROUP BY station
