-- One row per category mention: each click, and each integer item of the order and payment lists.
SELECT session_id, 'click' AS kind, click_category_id AS category_id
FROM user_visit_action WHERE click_category_id IS NOT NULL
UNION ALL
SELECT session_id, 'order' AS kind, c AS category_id FROM (
  SELECT session_id, unnest(list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c
  FROM user_visit_action WHERE order_category_ids IS NOT NULL)
UNION ALL
SELECT session_id, 'pay' AS kind, c AS category_id FROM (
  SELECT session_id, unnest(list_filter(list_transform(string_split(pay_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c
  FROM user_visit_action WHERE pay_category_ids IS NOT NULL)
