-- Step-count and duration histograms of the sessions the first valid session task selects.
WITH valid_tasks AS (
  SELECT task_id, task_type, task_param AS p FROM task
  WHERE coalesce(CASE WHEN json_valid(task_param) THEN json_type(task_param) = 'OBJECT' END, false)
), params AS (
  SELECT task_id, task_type,
         CASE WHEN regexp_full_match(nullif(json_extract_string(p, '$.startDate[0]'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(json_extract_string(p, '$.startDate[0]'), '%Y-%m-%d') AS DATE) END AS sd,
         CASE WHEN regexp_full_match(nullif(json_extract_string(p, '$.endDate[0]'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(json_extract_string(p, '$.endDate[0]'), '%Y-%m-%d') AS DATE) END AS ed,
         TRY_CAST(nullif(json_extract_string(p, '$.startAge[0]'), '') AS INTEGER) AS sa,
         TRY_CAST(nullif(json_extract_string(p, '$.endAge[0]'), '') AS INTEGER) AS ea,
         nullif(json_extract_string(p, '$.professionals[0]'), '') AS profs,
         nullif(json_extract_string(p, '$.cities[0]'), '') AS cities,
         nullif(json_extract_string(p, '$.sex[0]'), '') AS want_sex,
         nullif(json_extract_string(p, '$.keywords[0]'), '') AS keywords,
         nullif(json_extract_string(p, '$.categoryIds[0]'), '') AS cats
  FROM valid_tasks
), chosen AS (SELECT * FROM params WHERE task_id = (SELECT min(task_id) FROM params WHERE task_type = 'session')), actions AS (
  SELECT a.*, u.age, u.professional, u.city, u.sex,
         CASE WHEN regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) END AS day
  FROM user_visit_action a LEFT JOIN user_info u ON u.user_id = a.user_id
), kept AS (
  SELECT t.task_id, t.keywords, t.cats, a.*
  FROM actions a JOIN chosen t
    ON (t.sd IS NULL OR a.day >= t.sd) AND (t.ed IS NULL OR a.day <= t.ed)
   AND (t.sa IS NULL OR t.ea IS NULL OR a.age BETWEEN t.sa AND t.ea)
   AND (t.profs IS NULL OR list_contains(string_split(t.profs, ','), a.professional))
   AND (t.cities IS NULL OR list_contains(string_split(t.cities, ','), a.city))
   AND (t.want_sex IS NULL OR a.sex = t.want_sex)
), sessions AS (
  SELECT task_id, session_id FROM kept
  GROUP BY task_id, session_id, keywords, cats
  HAVING (keywords IS NULL OR coalesce(bool_or(list_contains(string_split(keywords, ','), search_keyword)), false))
     AND (cats IS NULL OR coalesce(bool_or(list_contains(list_filter(list_transform(string_split(cats, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL), click_category_id)), false))
), selected AS (
  SELECT k.* FROM kept k JOIN sessions s ON s.task_id = k.task_id AND s.session_id = k.session_id
), per_session AS (
  SELECT task_id, session_id, count(*) AS steps,
         coalesce(date_diff('second', min(ts), max(ts)), 0) AS secs
  FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM selected)
  GROUP BY task_id, session_id
), buckets(kind, bucket, lo, hi, inclusive) AS (VALUES
  ('step', '1_3', 1, 3, true), ('step', '4_6', 4, 6, true), ('step', '7_9', 7, 9, true), ('step', '10_29', 10, 29, true),
  ('step', '30_59', 30, 59, true), ('step', '60', 60, NULL, true),
  ('visit', '1s_4s', 1, 4, false), ('visit', '4s_7s', 4, 7, false), ('visit', '7s_10s', 7, 10, false),
  ('visit', '10s_30s', 10, 30, false), ('visit', '30s_60s', 30, 60, false), ('visit', '1m_3m', 60, 180, false),
  ('visit', '3m_10m', 180, 600, false), ('visit', '10m_30m', 600, 1800, false), ('visit', '30m', 1800, NULL, false)
), counted AS (
  SELECT c.task_id, b.kind, b.bucket,
         CAST(count(s.session_id) AS BIGINT) AS session_count,
         (SELECT count(*) FROM per_session) AS total
  FROM buckets b CROSS JOIN chosen c
  LEFT JOIN per_session s ON s.task_id = c.task_id AND (
       (b.kind = 'step' AND s.steps >= b.lo AND (b.hi IS NULL OR s.steps <= b.hi)) OR
       (b.kind = 'visit' AND s.secs >= b.lo AND (b.hi IS NULL OR s.secs < b.hi)))
  GROUP BY c.task_id, b.kind, b.bucket
)
SELECT task_id, kind, bucket, session_count,
       CASE WHEN total = 0 THEN 0.0 ELSE ((200 * session_count + total) // (2 * total)) / 100.0 END AS ratio
FROM counted
