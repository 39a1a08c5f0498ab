-- Raw date and time text beside their strictly parsed values.
SELECT session_id, date, action_time,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date_value,
       CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_ts
FROM user_visit_action
