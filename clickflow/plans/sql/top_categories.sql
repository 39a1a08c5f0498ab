-- The ten categories leading by clicks, orders, payments (descending), then category id.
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
), counts AS (SELECT category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM mentions GROUP BY category_id), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank, *
  FROM counts)
SELECT rank, category_id, click_count, order_count, pay_count FROM ranked WHERE rank <= 10
