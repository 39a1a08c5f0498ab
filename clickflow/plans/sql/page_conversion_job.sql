-- Moves from one page straight to another within a session, with their share of the first page's views.
WITH timed AS (
  SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action
  WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS place FROM timed WHERE ts IS NOT NULL
), views AS (
  SELECT a.session_id, a.place, a.page_id FROM ordered a LEFT JOIN ordered b ON b.session_id = a.session_id AND b.place = a.place - 1
  WHERE b.page_id IS DISTINCT FROM a.page_id
), moves AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY place) AS next_id FROM views
), totals AS (SELECT page_id, count(*) AS n FROM views GROUP BY 1)
SELECT m.page_id AS from_page_id, next_id AS to_page_id, count(*) AS move_count, any_value(n) AS view_count, count(*) / any_value(n) AS conversion_rate
FROM moves m JOIN totals t ON t.page_id = m.page_id WHERE next_id IS NOT NULL GROUP BY 1, 2
