-- The ten people whom most of a user's friends list, but the user does not.
WITH lines AS (
  SELECT string_split(value, ',')[1] AS u, unnest(string_split(value[instr(value, ',') + 1:], ' ')) AS f FROM friend_lines WHERE contains(value, ',')
), friends AS (
  SELECT DISTINCT TRY_CAST(u AS BIGINT) AS u, TRY_CAST(f AS BIGINT) AS f FROM lines
  WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(f, '[+-]?[0-9]+')
), candidates AS (
  SELECT a.u, b.f AS c, count(*) AS n FROM friends a JOIN friends b ON b.u = a.f
  WHERE b.f <> a.u AND NOT EXISTS (SELECT 1 FROM friends k WHERE k.u = a.u AND k.f = b.f) GROUP BY 1, 2
)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY n DESC, c) AS INTEGER) AS rank, c AS suggested_user_id, n AS common_count
FROM candidates QUALIFY rank <= 10
