-- Users that each ad reached on a day, in the seven days up to it, and for the first time.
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
), clean AS (
  SELECT * FROM clicks c WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist b WHERE b.user_id = c.user_id)
), seen AS (SELECT DISTINCT ad_id, user_id, date FROM clean)
SELECT ad_id, date, CAST(count(*) AS BIGINT) AS day_users,
       CAST((SELECT count(DISTINCT user_id) FROM seen e WHERE e.ad_id = s.ad_id AND e.date BETWEEN s.date - 6 AND s.date) AS BIGINT) AS period_users,
       CAST(count(*) FILTER (WHERE date = first_date) AS BIGINT) AS new_users
FROM seen s JOIN (SELECT ad_id, user_id, min(date) AS first_date FROM seen GROUP BY ad_id, user_id) f USING (ad_id, user_id)
GROUP BY ad_id, date
