-- late_arrival_report: DuckDB statement of what the query returns, over the tables as views.
SELECT date, count(*) AS rows,
       CAST(count_if((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) > 3 * 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP)))) / 86400000000) AS BIGINT) AS max_lag_days
FROM observations WHERE date IS NOT NULL GROUP BY date
