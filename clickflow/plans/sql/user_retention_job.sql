-- Share of the users who first came on a day that were active on each later one.
WITH days AS (
  SELECT DISTINCT user_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM user_visit_action
), cohorts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY user_id HAVING min(day) IS NOT NULL), sizes AS (
  SELECT cohort_date, CAST(count(*) AS BIGINT) AS cohort_users FROM cohorts GROUP BY cohort_date
)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, CAST(count(*) AS BIGINT) AS active_users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) WHERE day IS NOT NULL GROUP BY 1, 2
