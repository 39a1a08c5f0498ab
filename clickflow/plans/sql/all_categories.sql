-- Distinct categories clicked, ordered or paid for.
WITH mentions AS (
SELECT 'click' AS kind, click_category_id AS category_id
FROM user_visit_action WHERE click_category_id IS NOT NULL
UNION ALL
SELECT 'order' AS kind, c FROM (
  SELECT unnest(list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c
  FROM user_visit_action WHERE order_category_ids IS NOT NULL)
UNION ALL
SELECT 'pay' AS kind, c FROM (
  SELECT unnest(list_filter(list_transform(string_split(pay_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c
  FROM user_visit_action WHERE pay_category_ids IS NOT NULL)
)
SELECT DISTINCT category_id FROM mentions
