-- Per distinct seq, the sum of numbers (NULL as 0) over all seq up to it.
WITH d AS (SELECT DISTINCT seq, number FROM number_feed)
SELECT seq, number,
       CAST(sum(coalesce(number, 0)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM d
