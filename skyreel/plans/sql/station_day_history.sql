-- station_day_history: DuckDB statement of what the query returns, over the tables as views.
WITH v AS (
  SELECT *, count(*) AS copies FROM observations WHERE date IS NOT NULL GROUP BY ALL
), o AS (
  SELECT *, (row_number() OVER h)::INT AS version,
         concat_ws(',',
         CASE WHEN latitude IS DISTINCT FROM lag(latitude) OVER h THEN 'latitude' END,
         CASE WHEN longitude IS DISTINCT FROM lag(longitude) OVER h THEN 'longitude' END,
         CASE WHEN elevation IS DISTINCT FROM lag(elevation) OVER h THEN 'elevation' END,
         CASE WHEN name IS DISTINCT FROM lag(name) OVER h THEN 'name' END,
         CASE WHEN temp IS DISTINCT FROM lag(temp) OVER h THEN 'temp' END,
         CASE WHEN temp_attributes IS DISTINCT FROM lag(temp_attributes) OVER h THEN 'temp_attributes' END,
         CASE WHEN dewp IS DISTINCT FROM lag(dewp) OVER h THEN 'dewp' END,
         CASE WHEN visib IS DISTINCT FROM lag(visib) OVER h THEN 'visib' END,
         CASE WHEN wdsp IS DISTINCT FROM lag(wdsp) OVER h THEN 'wdsp' END,
         CASE WHEN max_temp IS DISTINCT FROM lag(max_temp) OVER h THEN 'max_temp' END,
         CASE WHEN min_temp IS DISTINCT FROM lag(min_temp) OVER h THEN 'min_temp' END,
         CASE WHEN prcp IS DISTINCT FROM lag(prcp) OVER h THEN 'prcp' END,
         CASE WHEN prcp_attributes IS DISTINCT FROM lag(prcp_attributes) OVER h THEN 'prcp_attributes' END,
         CASE WHEN sndp IS DISTINCT FROM lag(sndp) OVER h THEN 'sndp' END,
         CASE WHEN frshtt IS DISTINCT FROM lag(frshtt) OVER h THEN 'frshtt' END) AS differs
  FROM v
  WINDOW h AS (
    PARTITION BY station, date, CASE WHEN station = '99999999999' THEN {'n': name, 'a': latitude, 'o': longitude} END
    ORDER BY
             received_at NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, elevation NULLS FIRST, name
             NULLS FIRST, temp NULLS FIRST, temp_attributes NULLS FIRST, dewp NULLS FIRST, visib NULLS FIRST,
             wdsp NULLS FIRST, max_temp NULLS FIRST, min_temp NULLS FIRST, prcp NULLS FIRST, prcp_attributes
             NULLS FIRST, sndp NULLS FIRST, frshtt NULLS FIRST)
)
SELECT station, date, version, received_at, copies,
         latitude, longitude, elevation, name, temp, temp_attributes, dewp, visib, wdsp, max_temp, min_temp,
         prcp, prcp_attributes, sndp, frshtt,
       CASE WHEN version > 1 THEN differs ELSE '' END AS changed
FROM o
