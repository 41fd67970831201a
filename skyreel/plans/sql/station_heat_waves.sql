-- station_heat_waves: DuckDB statement of what the query returns, over the tables as views.
WITH d AS (
  SELECT station, date, max(max_temp) AS highest FROM observations
  WHERE date IS NOT NULL AND max_temp <> 9999.9 AND station <> '99999999999'
  GROUP BY 1, 2 HAVING max(max_temp) >= 90
), marked AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY station ORDER BY date) <> 1, true) AS begins FROM d
), runs AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY station ORDER BY date) AS run FROM marked
)
SELECT station, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       (max(highest) - 32) * 5 / 9 AS peak_temp_c
FROM runs GROUP BY station, run HAVING count(*) >= 3
