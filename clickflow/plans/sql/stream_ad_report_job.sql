-- Clicks per day, province, city and ad up to the hour of arrival in which a user is banned.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value, epoch(arrival_time)::BIGINT // 3600 AS hour FROM ad_log
), fields AS (
  SELECT hour, string_split(value, ',') AS p FROM records WHERE value IS NOT NULL
), clicks AS (
  SELECT hour,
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
), open_clicks AS (
  SELECT * FROM clicks c WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist b WHERE b.user_id = c.user_id)
), so_far AS (
  SELECT user_id, hour, sum(count(*)) OVER (PARTITION BY user_id, ad_id, date ORDER BY hour) AS n
  FROM open_clicks GROUP BY user_id, ad_id, date, hour
), bans AS (
  SELECT user_id, min(hour) AS banned_in_batch FROM so_far WHERE n >= 100 GROUP BY user_id
)
SELECT date, province_id, city_id, ad_id, CAST(count(*) AS BIGINT) AS click_count
FROM open_clicks c LEFT JOIN bans b USING (user_id)
WHERE b.banned_in_batch IS NULL OR c.hour <= b.banned_in_batch
GROUP BY 1, 2, 3, 4
