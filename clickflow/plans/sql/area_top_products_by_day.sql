-- Top three products per area on each day in the range of the first valid area-product task.
WITH valid_tasks AS (
  SELECT task_id, task_type, task_param AS p FROM task
  WHERE coalesce(CASE WHEN json_valid(task_param) THEN json_type(task_param) = 'OBJECT' END, false)
), params AS (
  SELECT task_id, task_type,
         CASE WHEN regexp_full_match(nullif(json_extract_string(p, '$.startDate[0]'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(json_extract_string(p, '$.startDate[0]'), '%Y-%m-%d') AS DATE) END AS sd,
         CASE WHEN regexp_full_match(nullif(json_extract_string(p, '$.endDate[0]'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(json_extract_string(p, '$.endDate[0]'), '%Y-%m-%d') AS DATE) END AS ed,
         TRY_CAST(nullif(json_extract_string(p, '$.startAge[0]'), '') AS INTEGER) AS sa,
         TRY_CAST(nullif(json_extract_string(p, '$.endAge[0]'), '') AS INTEGER) AS ea,
         nullif(json_extract_string(p, '$.professionals[0]'), '') AS profs,
         nullif(json_extract_string(p, '$.cities[0]'), '') AS cities,
         nullif(json_extract_string(p, '$.sex[0]'), '') AS want_sex,
         nullif(json_extract_string(p, '$.keywords[0]'), '') AS keywords,
         nullif(json_extract_string(p, '$.categoryIds[0]'), '') AS cats
  FROM valid_tasks
), chosen AS (SELECT * FROM params WHERE task_id = (SELECT min(task_id) FROM params WHERE task_type = 'area_product')), valid AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
         city_id, TRY_CAST(trim(click_product_id) AS BIGINT) AS click_product_id
  FROM user_visit_action
  WHERE regexp_full_match(trim(click_product_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(click_product_id) AS BIGINT) IS NOT NULL
), kept AS (
  SELECT t.task_id, v.* FROM valid v JOIN chosen t
    ON (t.sd IS NULL OR v.day >= t.sd) AND (t.ed IS NULL OR v.day <= t.ed)
), apc AS (
  SELECT k.task_id, k.day AS date, c.area, k.click_product_id, CAST(count(*) AS BIGINT) AS click_count,
         coalesce(array_to_string(list_sort(list_distinct(list(CAST(c.city_id AS VARCHAR) || ':' || c.city_name))), ','), '') AS city_infos
  FROM kept k JOIN city_info c ON c.city_id = k.city_id
  WHERE k.day IS NOT NULL GROUP BY k.task_id, k.day, c.area, k.click_product_id
), withp AS (
  SELECT a.*, p.product_name,
         CASE WHEN json_valid(p.extend_info) THEN TRY_CAST(json_extract_string(p.extend_info, '$.product_status') AS DOUBLE) END AS flag
  FROM apc a JOIN product_info p ON p.product_id = a.click_product_id
)
SELECT task_id, date, area,
       CASE WHEN area IN ('华北', '华东') THEN 'A级' WHEN area IN ('华南', '华中') THEN 'B级'
            WHEN area IN ('西北', '西南') THEN 'C级' WHEN area = '东北' THEN 'D级' ELSE 'E级' END AS area_level,
       rank, click_product_id, click_count, city_infos, product_name,
       CASE WHEN flag = 0 THEN 'self_operated' WHEN flag IS NOT NULL THEN 'third_party' END AS product_status
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY task_id, date, area ORDER BY click_count DESC, click_product_id) AS INTEGER) AS rank FROM withp)
WHERE rank <= 3
