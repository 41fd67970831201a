-- observation_quarantine: DuckDB statement of what the query returns, over the tables as views.
SELECT station, date, received_at, frshtt, reason
FROM (SELECT *, concat_ws(',',
    CASE WHEN date IS NULL THEN 'no_date' END,
    CASE WHEN station IS NULL OR NOT regexp_full_match(station, '[0-9]{11}') THEN 'bad_station' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position' END,
    CASE WHEN (latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90)
           OR (longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180) THEN 'bad_position' END,
    CASE WHEN frshtt IS NULL OR NOT regexp_full_match(frshtt, '[01]{1,6}') THEN 'bad_flags' END) AS reason FROM observations)
WHERE reason <> ''
