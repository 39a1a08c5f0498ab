-- What searches for a keyword led to before the session's next search.
WITH rows_ AS (
  SELECT DISTINCT session_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts, translate(trim(search_keyword), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword, click_category_id,
         coalesce(len(list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) > 0, false) AS ordered, coalesce(len(list_filter(list_transform(string_split(pay_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) > 0, false) AS paid
  FROM user_visit_action
), searches AS (
  SELECT DISTINCT session_id, ts, keyword FROM rows_ WHERE ts IS NOT NULL AND keyword <> ''
), times AS (
  SELECT session_id, ts, lead(ts) OVER (PARTITION BY session_id ORDER BY ts) AS until FROM (SELECT DISTINCT session_id, ts FROM searches)
), covered AS (
  SELECT s.session_id, s.ts, s.keyword, r.click_category_id, r.ordered, r.paid
  FROM searches s JOIN times t USING (session_id, ts) JOIN rows_ r ON r.session_id = s.session_id AND r.ts >= s.ts AND (t.until IS NULL OR r.ts < t.until)
), outcomes AS (
  SELECT keyword, session_id, ts, count(click_category_id) > 0 AS clicked, bool_or(ordered) AS ordered, bool_or(paid) AS paid FROM covered GROUP BY 1, 2, 3
), led_to AS (
  SELECT keyword, click_category_id, count(DISTINCT (session_id, ts)) AS times FROM covered WHERE click_category_id IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT keyword, click_category_id AS top_category_id FROM led_to QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY times DESC, click_category_id) = 1
)
SELECT keyword, CAST(count(*) AS BIGINT) AS search_count, CAST(count_if(clicked) AS BIGINT) AS click_count, CAST(count_if(ordered) AS BIGINT) AS order_count,
       CAST(count_if(paid) AS BIGINT) AS pay_count, any_value(top_category_id) AS top_category_id
FROM outcomes LEFT JOIN top USING (keyword) GROUP BY keyword
