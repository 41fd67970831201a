-- decode_event_flags: DuckDB statement of what the query returns, over the tables as views.
SELECT station, date, received_at, frshtt,
       substring(lpad(frshtt, 6, '0'), 1, 1) = '1' AS fog,
       substring(lpad(frshtt, 6, '0'), 2, 1) = '1' AS rain,
       substring(lpad(frshtt, 6, '0'), 3, 1) = '1' AS snow,
       substring(lpad(frshtt, 6, '0'), 4, 1) = '1' AS hail,
       substring(lpad(frshtt, 6, '0'), 5, 1) = '1' AS thunder,
       substring(lpad(frshtt, 6, '0'), 6, 1) = '1' AS tornado
FROM observations
