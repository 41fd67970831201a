-- station_position_history: DuckDB statement of what the query returns, over the tables as views.
WITH days AS (
  SELECT station, date, latitude, longitude FROM observations
  WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND station <> '99999999999'
  QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY received_at DESC, latitude DESC, longitude DESC) = 1
), marked AS (
  SELECT *, lag(latitude) OVER w IS DISTINCT FROM latitude OR lag(longitude) OVER w IS DISTINCT FROM longitude AS moved
  FROM days WINDOW w AS (PARTITION BY station ORDER BY date)
), numbered AS (
  SELECT *, count(*) FILTER (moved) OVER (PARTITION BY station ORDER BY date) AS period FROM marked
), periods AS (
  SELECT station, min(date) AS valid_from, latitude, longitude, count(*) AS days_reported
  FROM numbered GROUP BY station, period, latitude, longitude
), pairs AS (
  SELECT *, lead(valid_from) OVER w AS next_from, radians(latitude) AS lat, radians(longitude) AS lon,
    radians(lag(latitude) OVER w) AS lat0, radians(lag(longitude) OVER w) AS lon0
  FROM periods WINDOW w AS (PARTITION BY station ORDER BY valid_from)
)
SELECT station, valid_from, CAST(next_from - 1 AS DATE) AS valid_to, latitude, longitude, days_reported,
  2 * 6371 * asin(sqrt(pow(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2))) AS moved_km
FROM pairs
