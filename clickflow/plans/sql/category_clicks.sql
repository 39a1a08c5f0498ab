-- Click rows per clicked category.
SELECT click_category_id AS category_id, CAST(count(*) AS BIGINT) AS click_count
FROM user_visit_action WHERE click_category_id IS NOT NULL GROUP BY 1
