-- station_day_upsert: DuckDB statement of what the query returns, over the tables as views.
SELECT * FROM observations WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY received_at DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, elevation DESC NULLS LAST, name DESC NULLS LAST, temp DESC NULLS LAST, temp_attributes DESC NULLS LAST, dewp DESC NULLS LAST, visib DESC NULLS LAST, wdsp DESC NULLS LAST, max_temp DESC NULLS LAST, min_temp DESC NULLS LAST, prcp DESC NULLS LAST, prcp_attributes DESC NULLS LAST, sndp DESC NULLS LAST, frshtt DESC NULLS LAST) = 1
