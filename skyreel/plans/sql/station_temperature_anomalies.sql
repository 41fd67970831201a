-- station_temperature_anomalies: DuckDB statement of what the query returns, over the tables as views.
WITH m AS (
  SELECT station, strftime(date, '%Y-%m') AS month, count(*) AS rows, sum((temp - 32) * 5 / 9) AS s
  FROM observations WHERE temp IS NOT NULL AND temp <> 9999.9
  GROUP BY 1, 2
), o AS (SELECT station, sum(s) / sum(rows) AS station_mean FROM m GROUP BY 1)
SELECT station, month, rows, s / rows AS month_mean, station_mean, s / rows - station_mean AS anomaly
FROM m JOIN o USING (station) WHERE month IS NOT NULL
