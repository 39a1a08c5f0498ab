-- Accepted visit actions, typed: valid date and time, and a clicked product id that is
-- an integer or a missing-value marker; id lists become arrays of their integer items.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(trim(click_product_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(click_product_id) AS BIGINT) END AS product
  FROM user_visit_action
)
SELECT day AS date, user_id, session_id, page_id, ts AS action_time, search_keyword, click_category_id,
       product AS click_product_id,
       CASE WHEN coalesce(order_category_ids, '') = '' THEN NULL ELSE list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL) END AS order_category_ids,
       CASE WHEN coalesce(order_product_ids, '') = '' THEN NULL ELSE list_filter(list_transform(string_split(order_product_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL) END AS order_product_ids,
       CASE WHEN coalesce(pay_category_ids, '') = '' THEN NULL ELSE list_filter(list_transform(string_split(pay_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL) END AS pay_category_ids,
       CASE WHEN coalesce(pay_product_ids, '') = '' THEN NULL ELSE list_filter(list_transform(string_split(pay_product_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL) END AS pay_product_ids,
       city_id
FROM typed
WHERE day IS NOT NULL AND ts IS NOT NULL
  AND (click_product_id IS NULL OR click_product_id IN ('NULL', 'null', '') OR product IS NOT NULL)
