-- coldest_stations: DuckDB statement of what the query returns, over the tables as views.
SELECT station, count(*) AS rows, avg((temp - 32) * 5 / 9) AS Avg_Temp_Celsius
FROM observations
WHERE temp IS NOT NULL AND temp <> 9999.9
GROUP BY station HAVING count(*) >= 30
ORDER BY Avg_Temp_Celsius ASC, station LIMIT 10
