-- station_reporting_gaps: DuckDB statement of what the query returns, over the tables as views.
WITH d AS (SELECT DISTINCT station, date FROM observations WHERE date IS NOT NULL),
g AS (SELECT station, date, lag(date) OVER (PARTITION BY station ORDER BY date) AS prev FROM d)
SELECT station, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS BIGINT) AS missing_days
FROM g WHERE prev IS NOT NULL AND date - prev - 1 > 7
