-- observation_quality_report: DuckDB statement of what the query returns, over the tables as views.
SELECT 'station' AS column_name, count(*) AS rows, count(*) - count(station) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'date' AS column_name, count(*) AS rows, count(*) - count(date) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS rows, count(*) - count(latitude) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS rows, count(*) - count(longitude) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'elevation' AS column_name, count(*) AS rows, count(*) - count(elevation) AS nulls, CAST(count_if(elevation = -999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'temp' AS column_name, count(*) AS rows, count(*) - count(temp) AS nulls, CAST(count_if(temp = 9999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'temp_attributes' AS column_name, count(*) AS rows, count(*) - count(temp_attributes) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'dewp' AS column_name, count(*) AS rows, count(*) - count(dewp) AS nulls, CAST(count_if(dewp = 9999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'visib' AS column_name, count(*) AS rows, count(*) - count(visib) AS nulls, CAST(count_if(visib = 999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'wdsp' AS column_name, count(*) AS rows, count(*) - count(wdsp) AS nulls, CAST(count_if(wdsp = 999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'max_temp' AS column_name, count(*) AS rows, count(*) - count(max_temp) AS nulls, CAST(count_if(max_temp = 9999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'min_temp' AS column_name, count(*) AS rows, count(*) - count(min_temp) AS nulls, CAST(count_if(min_temp = 9999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'prcp' AS column_name, count(*) AS rows, count(*) - count(prcp) AS nulls, CAST(count_if(prcp = 99.99) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'prcp_attributes' AS column_name, count(*) AS rows, count(*) - count(prcp_attributes) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'sndp' AS column_name, count(*) AS rows, count(*) - count(sndp) AS nulls, CAST(count_if(sndp = 999.9) AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'frshtt' AS column_name, count(*) AS rows, count(*) - count(frshtt) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
UNION ALL
SELECT 'received_at' AS column_name, count(*) AS rows, count(*) - count(received_at) AS nulls, CAST(0 AS BIGINT) AS missing_codes FROM observations
