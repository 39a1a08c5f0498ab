-- Every task's JSON parameters as typed filter columns; malformed parameters give NULLs.
WITH t AS (
  SELECT task_id, task_type, task_param,
         coalesce(CASE WHEN json_valid(task_param) THEN json_type(task_param) = 'OBJECT' END, false) AS valid
  FROM task
), raw AS (
  SELECT task_id, task_type, valid,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.startDate[0]'), '') END AS start_date,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.endDate[0]'), '') END AS end_date,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.startAge[0]'), '') END AS start_age,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.endAge[0]'), '') END AS end_age,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.professionals[0]'), '') END AS professionals,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.cities[0]'), '') END AS cities,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.sex[0]'), '') END AS sex,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.keywords[0]'), '') END AS keywords,
         CASE WHEN valid THEN nullif(json_extract_string(task_param, '$.categoryIds[0]'), '') END AS category_ids
  FROM t
)
SELECT task_id, task_type, valid,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
       TRY_CAST(start_age AS INTEGER) AS start_age, TRY_CAST(end_age AS INTEGER) AS end_age,
       professionals, cities, sex, keywords, category_ids
FROM raw
