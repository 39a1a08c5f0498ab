-- Visit actions dated 2026-03-05 .. 2026-03-20 (inclusive) with typed date and time.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, *
  FROM user_visit_action
)
SELECT day AS date, user_id, session_id, page_id,
       CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
       search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
       pay_category_ids, pay_product_ids, city_id
FROM typed
WHERE day BETWEEN DATE '2026-03-05' AND DATE '2026-03-20'
