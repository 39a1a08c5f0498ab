-- Clicks per ad in one-hour windows starting at every ten-minute mark since the epoch.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM ad_log
), fields AS (
  SELECT kafka_partition, kafka_offset, string_split(value, ',') AS p FROM records WHERE value IS NOT NULL
), clicks AS (
  SELECT kafka_partition, kafka_offset,
         epoch_ms(CAST(p[1] AS BIGINT)) AS ts,
         CAST(epoch_ms(CAST(p[1] AS BIGINT)) AS DATE) AS date,
         CAST(p[2] AS BIGINT) AS province_id, CAST(p[3] AS BIGINT) AS city_id,
         CAST(p[4] AS BIGINT) AS user_id, CAST(p[5] AS BIGINT) AS ad_id
  FROM fields
  WHERE len(p) >= 5
    AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
), placed AS (
  SELECT ad_id, epoch_ms(ts) - (epoch_ms(ts) % 600000) - k * 600000 AS start_ms
  FROM clicks, (SELECT unnest(range(6)) AS k)
)
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 3600000) AS window_end, ad_id,
       CAST(count(*) AS BIGINT) AS click_count
FROM placed GROUP BY start_ms, ad_id
