-- region_season_precipitation: DuckDB statement of what the query returns, over the tables as views.
WITH stats AS (
SELECT name AS NAME, latitude AS Latitude, longitude AS Longitude, CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10, 11) THEN 'Autumn' WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Unknown' END AS Season,
       avg((temp - 32) * 5 / 9) AS Avg_Temp_Celsius, avg(prcp) AS Avg_Precipitation
FROM observations GROUP BY 1, 2, 3, 4
)
SELECT CASE WHEN Latitude IS NULL OR Longitude IS NULL THEN NULL
    WHEN Latitude BETWEEN 24.396308 AND 49.384358 AND Longitude BETWEEN -125 AND -66.93457 THEN 'North America'
    WHEN Latitude BETWEEN -90 AND -60 AND Longitude BETWEEN -180 AND 180 THEN 'Antarctica'
    WHEN Latitude BETWEEN 35 AND 71 AND Longitude BETWEEN -10 AND 60 THEN 'Europe'
    WHEN Latitude BETWEEN -35 AND 35 AND Longitude BETWEEN -18 AND 52 THEN 'Africa'
    WHEN Latitude BETWEEN -56 AND 13 AND Longitude BETWEEN -81 AND -35 THEN 'South America'
    WHEN Latitude BETWEEN -50 AND 10 AND Longitude BETWEEN 110 AND 180 THEN 'Oceania'
    WHEN Latitude BETWEEN -10 AND 80 AND Longitude BETWEEN 60 AND 180 THEN 'Asia'
    ELSE 'Unknown' END AS Region,
       Season, avg(Avg_Precipitation) AS Avg_Precipitation
FROM stats GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
