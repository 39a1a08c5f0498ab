-- Distinct ad-log records that do not parse into clicks, unchanged, with the reason:
-- missing (NULL or empty), short (fewer than five fields) or not_integer.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_time, value FROM ad_log
), checked AS (
  SELECT *, string_split(value, ',') AS p FROM records
)
SELECT topic, kafka_partition, kafka_offset, arrival_time, value,
       CASE WHEN value IS NULL OR value = '' THEN 'missing' WHEN len(p) < 5 THEN 'short' ELSE 'not_integer' END AS reason
FROM checked
WHERE NOT coalesce(len(p) >= 5
    AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL, false)
