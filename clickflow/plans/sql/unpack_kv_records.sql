-- Packed key=value summaries as one text column per key; an entry counts only when it splits
-- on '=' into exactly two parts once trailing '=' are ignored, and the first such entry wins.
WITH pairs AS (
  SELECT record_id,
         list_filter(list_transform(string_split(value, '|'), lambda e:
             CASE WHEN e = '' THEN [''] WHEN rtrim(e, '=') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(e, '='), '=') END), lambda p: len(p) = 2) AS kv
  FROM session_digest
)
SELECT record_id,
       list_filter(kv, lambda p: p[1] = 'sessionid')[1][2] AS session_id,
       list_filter(kv, lambda p: p[1] = 'searchKeywords')[1][2] AS search_keywords,
       list_filter(kv, lambda p: p[1] = 'clickCategoryIds')[1][2] AS click_category_ids,
       list_filter(kv, lambda p: p[1] = 'visitLength')[1][2] AS visit_length,
       list_filter(kv, lambda p: p[1] = 'stepLength')[1][2] AS step_length,
       list_filter(kv, lambda p: p[1] = 'startTime')[1][2] AS start_time
FROM pairs
