-- Each session's duration in minutes, rounded half-up to two places.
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
)
SELECT session_id, visit_length, ((200 * visit_length + 60) // 120) / 100.0 AS visit_minutes FROM summary
