-- incremental_station_season_stats: DuckDB statement of what the query returns, over the tables as views.
SELECT name AS NAME, latitude AS Latitude, longitude AS Longitude, CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10, 11) THEN 'Autumn' WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Unknown' END AS Season,
       avg((temp - 32) * 5 / 9) AS Avg_Temp_Celsius, avg(prcp) AS Avg_Precipitation
FROM observations GROUP BY 1, 2, 3, 4
