-- weather_event_counts_unpadded: DuckDB statement of what the query returns, over the tables as views.
SELECT CAST(sum(CASE WHEN substring(frshtt, 1, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS fog,
       CAST(sum(CASE WHEN substring(frshtt, 2, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS rain,
       CAST(sum(CASE WHEN substring(frshtt, 3, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS snow,
       CAST(sum(CASE WHEN substring(frshtt, 4, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS hail,
       CAST(sum(CASE WHEN substring(frshtt, 5, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS thunder,
       CAST(sum(CASE WHEN substring(frshtt, 6, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS tornado
FROM observations
