-- Sessions that clicked a category, then ordered it, then paid for it.
WITH rows_ AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM user_visit_action), clicks AS (
  SELECT session_id, click_category_id AS category_id, min(ts) AS clicked FROM rows_ WHERE ts IS NOT NULL AND click_category_id IS NOT NULL GROUP BY 1, 2
), orders AS (
  SELECT session_id, unnest(list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS category_id, ts FROM rows_ WHERE ts IS NOT NULL
), pays AS (
  SELECT session_id, unnest(list_filter(list_transform(string_split(pay_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS category_id, ts FROM rows_ WHERE ts IS NOT NULL
), ordered AS (
  SELECT session_id, category_id, min(ts) AS ordered FROM orders JOIN clicks USING (session_id, category_id) WHERE ts > clicked GROUP BY 1, 2
), paid AS (
  SELECT DISTINCT session_id, category_id, 1 AS paid FROM pays JOIN ordered USING (session_id, category_id) WHERE ts > ordered
)
SELECT category_id, CAST(count(*) AS BIGINT) AS click_sessions, CAST(count(ordered) AS BIGINT) AS order_sessions, CAST(count(paid) AS BIGINT) AS pay_sessions,
       count(ordered) / count(*) AS order_rate, count(paid) / count(*) AS pay_rate
FROM clicks LEFT JOIN ordered USING (session_id, category_id) LEFT JOIN paid USING (session_id, category_id)
GROUP BY category_id
