-- Clicks per area and product with the sorted distinct city labels.
WITH valid AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         city_id, TRY_CAST(trim(click_product_id) AS BIGINT) AS click_product_id
  FROM user_visit_action
  WHERE regexp_full_match(trim(click_product_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(click_product_id) AS BIGINT) IS NOT NULL
), joined AS (
  SELECT v.date, v.city_id, c.city_name, c.area, v.click_product_id
  FROM valid v JOIN city_info c ON c.city_id = v.city_id
), labeled AS (
  SELECT date, city_id, area, click_product_id, CAST(city_id AS VARCHAR) || ':' || city_name AS city_info FROM joined
), apc AS (
  SELECT area, click_product_id, CAST(count(*) AS BIGINT) AS click_count,
         coalesce(array_to_string(list_sort(list_distinct(list(city_info))), ','), '') AS city_infos
  FROM labeled GROUP BY area, click_product_id
), withp AS (
  SELECT a.area, a.click_product_id, a.click_count, a.city_infos, p.product_name, p.extend_info
  FROM apc a JOIN product_info p ON p.product_id = a.click_product_id
)
SELECT * FROM apc
