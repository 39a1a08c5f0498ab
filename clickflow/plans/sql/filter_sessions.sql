-- Actions dated 2026-03-05 .. 2026-03-25 of users aged 20-50 who are engineers or teachers,
-- in sessions where such an action clicked category 1, 2, 3, 4 or 5.
WITH kept AS (
  SELECT * FROM user_visit_action
  WHERE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) BETWEEN DATE '2026-03-05' AND DATE '2026-03-25'
    AND user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50 AND professional IN ('engineer', 'teacher'))
)
SELECT * FROM kept
WHERE session_id IN (SELECT session_id FROM kept WHERE click_category_id IN (1, 2, 3, 4, 5))
