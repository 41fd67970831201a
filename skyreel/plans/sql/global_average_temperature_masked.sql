-- global_average_temperature_masked: DuckDB statement of what the query returns, over the tables as views.
SELECT avg(CASE WHEN temp <> 9999.9 THEN (temp - 32) * 5 / 9 END) AS Global_Avg_Temp_Celsius FROM observations
