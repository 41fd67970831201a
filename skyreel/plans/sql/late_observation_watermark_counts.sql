-- late_observation_watermark_counts: DuckDB statement of what the query returns, over the tables as views.
WITH d AS (
  SELECT date, received_at, frshtt,
         max(date) OVER (ORDER BY received_at
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen_max
  FROM observations WHERE date IS NOT NULL
)
SELECT date, count(*) AS observations,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 1, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS fog,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 2, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS rain,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 3, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS snow,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 4, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS hail,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 5, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS thunder,
       CAST(sum(CASE WHEN substring(lpad(frshtt, 6, '0'), 6, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT) AS tornado
FROM d WHERE seen_max IS NULL OR NOT (date + 3 < seen_max)
GROUP BY date
