-- Day, city and product of actions whose clicked product id is an integer.
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       city_id,
       TRY_CAST(trim(click_product_id) AS BIGINT) AS click_product_id
FROM user_visit_action
WHERE regexp_full_match(trim(click_product_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(click_product_id) AS BIGINT) IS NOT NULL
