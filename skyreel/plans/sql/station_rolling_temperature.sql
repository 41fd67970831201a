-- station_rolling_temperature: DuckDB statement of what the query returns, over the tables as views.
WITH d AS (
  SELECT station, date, avg(CASE WHEN temp <> 9999.9 THEN (temp - 32) * 5 / 9 END) AS day_mean
  FROM observations WHERE date IS NOT NULL GROUP BY station, date
)
SELECT station, date, day_mean,
       avg(day_mean) OVER (PARTITION BY station ORDER BY date
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7d_mean
FROM d
