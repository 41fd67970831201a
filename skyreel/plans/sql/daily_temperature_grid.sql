-- daily_temperature_grid: DuckDB statement of what the query returns, over the tables as views.
WITH cells AS (
  SELECT i * 5 - 87.5::DOUBLE AS cell_latitude, j * 5 - 177.5::DOUBLE AS cell_longitude FROM range(36) r(i), range(72) c(j)
), reach AS (
  SELECT station, cell_latitude, cell_longitude, 2 * 6371 * asin(sqrt(
    pow(sin(radians(cell_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(cell_latitude)) * pow(sin(radians(cell_longitude - longitude) / 2), 2))) AS distance
  FROM stations, cells WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), days AS (
  SELECT station, date, avg((temp - 32) * 5 / 9) AS value_c FROM observations
  WHERE date IS NOT NULL AND temp IS NOT NULL AND temp <> 9999.9 GROUP BY 1, 2
), chosen AS (
  SELECT date, cell_latitude, cell_longitude, value_c, 1 / pow(greatest(distance, 1), 2) AS weight
  FROM reach JOIN days USING (station) WHERE distance <= 1000
  QUALIFY row_number() OVER (PARTITION BY date, cell_latitude, cell_longitude ORDER BY distance, station) <= 8
)
SELECT date, cell_latitude, cell_longitude, CAST(count(*) AS INTEGER) AS stations, sum(weight * value_c) / sum(weight) AS temp_c
FROM chosen GROUP BY ALL
