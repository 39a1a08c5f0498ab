-- Raw visit actions that fail validation, unchanged, with the first failing check:
-- bad_date, bad_time, or bad_product (a clicked product id that is neither an integer nor a missing marker).
WITH checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(trim(click_product_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(click_product_id) AS BIGINT) END AS product
  FROM user_visit_action
), reasoned AS (
  SELECT *, CASE WHEN day IS NULL THEN 'bad_date' WHEN ts IS NULL THEN 'bad_time'
                 WHEN NOT (click_product_id IS NULL OR click_product_id IN ('NULL', 'null', '') OR product IS NOT NULL) THEN 'bad_product' END AS reason
  FROM checked
)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, reason
FROM reasoned WHERE reason IS NOT NULL
