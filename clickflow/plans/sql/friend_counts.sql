-- For each friend-list line with an integer user before the first comma: the number of
-- space-separated friends after it (trailing empty tokens dropped; 0 when none).
WITH l AS (
  SELECT value, split_part(value, ',', 1) AS head,
         CASE WHEN position(',' IN value) > 0 THEN substr(value, position(',' IN value) + 1) ELSE '' END AS rest
  FROM friend_lines
)
SELECT CAST(head AS BIGINT) AS user_id,
       CAST(CASE WHEN rest = '' THEN 0 WHEN rtrim(rest, ' ') = '' THEN 0
                 ELSE len(string_split(rtrim(rest, ' '), ' ')) END AS INTEGER) AS friend_count
FROM l
WHERE regexp_full_match(head, '[+-]?[0-9]+') AND TRY_CAST(head AS BIGINT) IS NOT NULL
