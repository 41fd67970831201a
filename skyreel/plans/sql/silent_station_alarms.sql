-- silent_station_alarms: DuckDB statement of what the query returns, over the tables as views.
WITH arrivals AS (
  SELECT station, received_at, lead(received_at) OVER (PARTITION BY station ORDER BY received_at) AS following
  FROM (SELECT DISTINCT station, received_at FROM observations)
)
SELECT station, received_at AS last_received_at, received_at + INTERVAL 168 HOUR AS alarm_at FROM arrivals
WHERE coalesce(following, (SELECT max(received_at) FROM observations)) > received_at + INTERVAL 168 HOUR
