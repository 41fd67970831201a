-- event_counts_by_region: DuckDB statement of what the query returns, over the tables as views.
SELECT CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
    WHEN latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -125 AND -66.93457 THEN 'North America'
    WHEN latitude BETWEEN -90 AND -60 AND longitude BETWEEN -180 AND 180 THEN 'Antarctica'
    WHEN latitude BETWEEN 35 AND 71 AND longitude BETWEEN -10 AND 60 THEN 'Europe'
    WHEN latitude BETWEEN -35 AND 35 AND longitude BETWEEN -18 AND 52 THEN 'Africa'
    WHEN latitude BETWEEN -56 AND 13 AND longitude BETWEEN -81 AND -35 THEN 'South America'
    WHEN latitude BETWEEN -50 AND 10 AND longitude BETWEEN 110 AND 180 THEN 'Oceania'
    WHEN latitude BETWEEN -10 AND 80 AND longitude BETWEEN 60 AND 180 THEN 'Asia'
    ELSE 'Unknown' END AS Region,
       count(*) AS rows,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 1, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS fog,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 2, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS rain,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 3, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS snow,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 4, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS hail,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 5, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS thunder,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 6, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS tornado
FROM observations GROUP BY 1
