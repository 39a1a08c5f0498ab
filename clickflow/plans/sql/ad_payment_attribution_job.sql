-- Payments credited to the user's latest ad click within 24 hours before them.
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
), payments AS (
  SELECT row_number() OVER () AS id, user_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS paid_at
  FROM (SELECT DISTINCT * FROM user_visit_action WHERE len(list_filter(list_transform(string_split(pay_product_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) > 0)
), candidates AS (
  SELECT p.id, p.user_id, c.ad_id, row_number() OVER (PARTITION BY p.id ORDER BY c.ts DESC, c.ad_id) AS place
  FROM payments p JOIN clean c ON c.user_id = p.user_id AND c.ts <= p.paid_at AND c.ts >= p.paid_at - INTERVAL 24 HOUR
), credited AS (
  SELECT ad_id, count(*) AS payment_count, count(DISTINCT user_id) AS payer_count FROM candidates WHERE place = 1 GROUP BY ad_id
)
SELECT ad_id, CAST(count(*) AS BIGINT) AS click_count, CAST(coalesce(any_value(payment_count), 0) AS BIGINT) AS payment_count,
       CAST(coalesce(any_value(payer_count), 0) AS BIGINT) AS payer_count
FROM clean LEFT JOIN credited USING (ad_id) GROUP BY ad_id
