-- duplicate_station_days: DuckDB statement of what the query returns, over the tables as views.
WITH v AS (
  SELECT *, count(*) AS copies FROM observations WHERE date IS NOT NULL GROUP BY ALL
)
SELECT station, date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM v GROUP BY station, date HAVING sum(copies) > 1
