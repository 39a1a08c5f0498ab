-- Empty-keyword flag, order list with one stray comma removed per end, padded page code.
SELECT session_id,
       coalesce(search_keyword, '') = '' AS keyword_empty,
       regexp_replace(regexp_replace(order_category_ids, '^,', ''), ',$', '') AS order_ids_trimmed,
       CASE WHEN length(CAST(page_id AS VARCHAR)) = 2 THEN CAST(page_id AS VARCHAR)
            ELSE '0' || CAST(page_id AS VARCHAR) END AS page_code
FROM user_visit_action
