-- daily_global_temperature: DuckDB statement of what the query returns, over the tables as views.
SELECT date, count(*) AS rows, avg(CASE WHEN temp <> 9999.9 THEN (temp - 32) * 5 / 9 END) AS Avg_Temp_Celsius
FROM observations WHERE date IS NOT NULL GROUP BY date
