-- enrich_observations: DuckDB statement of what the query returns, over the tables as views.
SELECT *, (temp - 32) * 5 / 9 AS TEMP_Celsius, CAST(month(date) AS INTEGER) AS Month,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10, 11) THEN 'Autumn' WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Unknown' END AS Season
FROM observations
