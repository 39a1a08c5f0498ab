-- The ten sessions with most clicks in each of the ten leading categories of the first valid session task.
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
), mentions AS (
  SELECT task_id, 'click' AS kind, click_category_id AS category_id FROM selected WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT task_id, 'order', c FROM (SELECT task_id, unnest(list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c FROM selected WHERE order_category_ids IS NOT NULL)
  UNION ALL
  SELECT task_id, 'pay', c FROM (SELECT task_id, unnest(list_filter(list_transform(string_split(pay_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c FROM selected WHERE pay_category_ids IS NOT NULL)
), counts AS (
  SELECT task_id, category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM mentions GROUP BY task_id, category_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
  FROM counts
), clicks AS (
  SELECT task_id, click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count FROM selected GROUP BY 1, 2, 3
), placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS session_rank FROM clicks WHERE category_id IS NOT NULL
)
SELECT p.task_id, r.rank AS category_rank, p.category_id, session_rank, session_id, p.click_count
FROM placed p JOIN ranked r ON r.category_id = p.category_id AND r.rank <= 10 WHERE session_rank <= 10
