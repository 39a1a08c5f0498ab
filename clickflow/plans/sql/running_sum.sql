-- Final running total: the sum and count of non-NULL numbers over distinct seq.
SELECT CAST(coalesce(sum(number), 0) AS BIGINT) AS total, CAST(count(number) AS BIGINT) AS numbers
FROM (SELECT DISTINCT seq, number FROM number_feed)
