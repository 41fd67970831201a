-- station_directory_mismatch: DuckDB statement of what the query returns, over the tables as views.
WITH j AS (
  SELECT o.station, o.name, o.date, s.station IS NOT NULL AS known, s.name AS dir_name, s.begin_date, s.end_date
  FROM observations o LEFT JOIN stations s ON o.station = s.station
)
SELECT station, 'unknown_station' AS issue, count(*) AS rows FROM j WHERE NOT known GROUP BY station
UNION ALL
SELECT station, 'name_differs', count(*) FROM j
WHERE name IS NOT NULL AND dir_name IS NOT NULL AND lower(trim(name)) <> lower(trim(dir_name)) GROUP BY station
UNION ALL
SELECT station, 'outside_record', count(*) FROM j WHERE date < begin_date OR date > end_date GROUP BY station
