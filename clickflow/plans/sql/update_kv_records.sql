-- The first visitLength entry of each packed record rewritten to visitLength=0.
WITH e AS (
  SELECT record_id, string_split(value, '|') AS entries FROM session_digest
), p AS (
  SELECT record_id, entries, list_position(list_transform(entries, lambda x: split_part(x, '=', 1)), 'visitLength') AS pos FROM e
)
SELECT record_id, array_to_string(list_transform(entries, lambda x, i: CASE WHEN i = pos THEN 'visitLength=0' ELSE x END), '|') AS value
FROM p
