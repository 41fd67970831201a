-- locate_country: DuckDB statement of what the query returns, over the tables as views.
WITH p AS (SELECT DISTINCT latitude, longitude FROM stations),
m AS (
  SELECT p.latitude, p.longitude, arg_min(c.country, c.box_id) AS country,
         arg_min(c.country_name, c.box_id) AS country_name
  FROM p JOIN country_areas c
    ON p.latitude BETWEEN c.lat_min AND c.lat_max AND p.longitude BETWEEN c.lon_min AND c.lon_max
  GROUP BY p.latitude, p.longitude
)
SELECT p.latitude, p.longitude, m.country, m.country_name
FROM p LEFT JOIN m ON p.latitude = m.latitude AND p.longitude = m.longitude
