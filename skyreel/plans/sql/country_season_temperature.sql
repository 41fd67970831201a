-- country_season_temperature: DuckDB statement of what the query returns, over the tables as views.
WITH o AS (
  SELECT latitude, longitude, CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10, 11) THEN 'Autumn' WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Unknown' END AS Season, temp FROM observations
), p AS (SELECT DISTINCT latitude, longitude FROM o),
m AS (
  SELECT p.latitude, p.longitude, arg_min(c.country, c.box_id) AS country
  FROM p JOIN country_areas c
    ON p.latitude BETWEEN c.lat_min AND c.lat_max AND p.longitude BETWEEN c.lon_min AND c.lon_max
  GROUP BY p.latitude, p.longitude
)
SELECT m.country, o.Season, count(*) AS rows, avg(CASE WHEN temp <> 9999.9 THEN (temp - 32) * 5 / 9 END) AS Avg_Temp_Celsius
FROM o LEFT JOIN m ON o.latitude = m.latitude AND o.longitude = m.longitude
GROUP BY 1, 2
