-- event_counts_by_season: DuckDB statement of what the query returns, over the tables as views.
SELECT CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10, 11) THEN 'Autumn' WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Unknown' END AS Season, count(*) AS rows,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 1, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS fog,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 2, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS rain,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 3, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS snow,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 4, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS hail,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 5, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS thunder,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 6, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS tornado
FROM observations GROUP BY 1
