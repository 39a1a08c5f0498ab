-- Sessions and their share per step-count bucket (inclusive bounds).
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), summary AS (
  SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time,
         CAST(coalesce(date_diff('second', min(ts), max(ts)), 0) AS BIGINT) AS visit_length,
         CAST(count(*) AS BIGINT) AS step_length,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), CAST([] AS VARCHAR[])) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id))), CAST([] AS BIGINT[])) AS click_category_ids
  FROM timed GROUP BY session_id
), buckets(bucket, lo, hi) AS (VALUES ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_29', 10, 29), ('30_59', 30, 59), ('60', 60, NULL))
SELECT bucket, session_count,
       CASE WHEN total = 0 THEN 0.0 ELSE ((200 * session_count + total) // (2 * total)) / 100.0 END AS ratio
FROM (
  SELECT b.bucket, CAST(count(s.session_id) AS BIGINT) AS session_count, (SELECT count(*) FROM summary) AS total
  FROM buckets b LEFT JOIN summary s ON s.step_length >= b.lo AND (b.hi IS NULL OR s.step_length <= b.hi)
  GROUP BY b.bucket)
