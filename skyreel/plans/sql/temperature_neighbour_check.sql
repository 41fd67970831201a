-- temperature_neighbour_check: DuckDB statement of what the query returns, over the tables as views.
WITH places AS (
  SELECT station, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
  SELECT a.station, b.station AS neighbour
  FROM places a JOIN places b ON a.station <> b.station
  QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY
    pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2), b.station) <= 5
), days AS (
  SELECT station, date, avg((temp - 32) * 5 / 9) AS value_c FROM observations
  WHERE date IS NOT NULL AND temp IS NOT NULL AND temp <> 9999.9 GROUP BY 1, 2
), expected AS (
  SELECT near.station, date, CAST(count(*) AS INTEGER) AS neighbours, avg(value_c) AS expected_c
  FROM near JOIN days ON days.station = neighbour GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT station, date, value_c, neighbours, expected_c, value_c - expected_c AS deviation_c
FROM days JOIN expected USING (station, date) WHERE abs(round(value_c - expected_c, 6)) > 10
