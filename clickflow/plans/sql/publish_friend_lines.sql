-- One keyless message per friend-list line, the line's exact text as value.
SELECT CAST(NULL AS VARCHAR) AS key, value FROM friend_lines
