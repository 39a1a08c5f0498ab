-- Strict before/after flags of create_time against finish_time, and their difference in seconds.
WITH t AS (
  SELECT task_id,
         CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS t1,
         CASE WHEN regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(finish_time, '%Y-%m-%d %H:%M:%S') END AS t2
  FROM task
)
SELECT task_id, coalesce(t1 < t2, false) AS is_before, coalesce(t1 > t2, false) AS is_after,
       CAST(coalesce(date_diff('second', t2, t1), 0) AS BIGINT) AS span_seconds
FROM t
