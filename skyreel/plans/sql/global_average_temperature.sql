-- global_average_temperature: DuckDB statement of what the query returns, over the tables as views.
SELECT avg((temp - 32) * 5 / 9) AS Global_Avg_Temp_Celsius FROM observations
