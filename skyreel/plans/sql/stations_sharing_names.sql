-- stations_sharing_names: DuckDB statement of what the query returns, over the tables as views.
WITH n AS (SELECT * FROM observations WHERE name IS NOT NULL),
c AS (SELECT name, count(DISTINCT station) AS codes, count(*) AS rows FROM n GROUP BY name),
p AS (SELECT name, count(*) AS positions FROM (SELECT DISTINCT name, latitude, longitude FROM n) GROUP BY name)
SELECT c.name, c.codes, p.positions, c.rows
FROM c JOIN p ON c.name = p.name
WHERE c.codes > 1 OR p.positions > 1
