-- monthly_report_revisions: DuckDB statement of what the query returns, over the tables as views.
WITH publications AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(CAST(received_at AS TIMESTAMP))) + INTERVAL 1 MONTH FROM observations),
    (SELECT date_trunc('month', max(CAST(received_at AS TIMESTAMP))) + INTERVAL 1 MONTH FROM observations),
    INTERVAL 1 MONTH)) AS TIMESTAMP) AS published_at
), known AS (
  SELECT published_at, station, date, temp
  FROM publications JOIN observations ON CAST(received_at AS TIMESTAMP) < published_at
  WHERE date IS NOT NULL AND station <> '99999999999' AND date_trunc('month', date) + INTERVAL 1 MONTH <= published_at
  QUALIFY row_number() OVER (PARTITION BY published_at, station, date ORDER BY received_at DESC, temp DESC NULLS LAST) = 1
), regions AS (
  SELECT station, CASE
    WHEN latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -125 AND -66.93457 THEN 'North America'
    WHEN latitude BETWEEN -90 AND -60 AND longitude BETWEEN -180 AND 180 THEN 'Antarctica'
    WHEN latitude BETWEEN 35 AND 71 AND longitude BETWEEN -10 AND 60 THEN 'Europe'
    WHEN latitude BETWEEN -35 AND 35 AND longitude BETWEEN -18 AND 52 THEN 'Africa'
    WHEN latitude BETWEEN -56 AND 13 AND longitude BETWEEN -81 AND -35 THEN 'South America'
    WHEN latitude BETWEEN -50 AND 10 AND longitude BETWEEN 110 AND 180 THEN 'Oceania'
    WHEN latitude BETWEEN -10 AND 80 AND longitude BETWEEN 60 AND 180 THEN 'Asia'
    ELSE 'Unknown' END AS Region
  FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), station_means AS (
  SELECT published_at, Region, CAST(date_trunc('month', date) AS DATE) AS month, station,
    count(*) AS days, avg((temp - 32) * 5 / 9) AS mean
  FROM known JOIN regions USING (station) WHERE temp IS NOT NULL AND temp <> 9999.9 GROUP BY ALL
), means AS (
  SELECT published_at, Region, month, CAST(sum(days) AS BIGINT) AS station_days, avg(mean) AS avg_temp_c
  FROM station_means GROUP BY ALL
)
SELECT m.*, round(m.avg_temp_c - p.avg_temp_c, 6) AS revision
FROM means m LEFT JOIN means p
  ON p.Region = m.Region AND p.month = m.month AND p.published_at = m.published_at - INTERVAL 1 MONTH
