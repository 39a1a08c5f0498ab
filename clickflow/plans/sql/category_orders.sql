-- Mentions of each category in order lists.
SELECT c AS category_id, CAST(count(*) AS BIGINT) AS order_count FROM (
  SELECT unnest(list_filter(list_transform(string_split(order_category_ids, ','), lambda i: CASE WHEN regexp_full_match(trim(i), '[+-]?[0-9]+') THEN TRY_CAST(trim(i) AS BIGINT) END), lambda i: i IS NOT NULL)) AS c
  FROM user_visit_action WHERE order_category_ids IS NOT NULL)
GROUP BY 1
