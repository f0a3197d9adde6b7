-- Unknown sending logins with the nearest staff login, at most two edits away, case ignored.
WITH o AS (
  SELECT record_id, split_part(split_part(content, 'from ', 2), ' to', 1) AS origin_loc
  FROM varfield WHERE varfield_type_code = 'm' AND contains(content, 'IN TRANSIT')),
unknown AS (
  SELECT origin_loc, count(*) AS messages, count(DISTINCT record_id) AS items
  FROM o WHERE origin_loc NOT IN (SELECT name FROM iii_user) GROUP BY origin_loc),
near AS (
  SELECT origin_loc, name, levenshtein(lower(origin_loc), lower(name)) AS edits
  FROM unknown, (SELECT DISTINCT name FROM iii_user)
  WHERE levenshtein(lower(origin_loc), lower(name)) <= 2),
best AS (SELECT origin_loc, min(edits) AS edits FROM near GROUP BY origin_loc)
SELECT origin_loc, CAST(messages AS BIGINT) AS messages, CAST(items AS BIGINT) AS items,
       min(name) AS suggested_login, CAST(edits AS INTEGER) AS edits,
       CAST(CASE WHEN edits IS NOT NULL THEN count(*) - 1 END AS BIGINT) AS equally_near
FROM unknown LEFT JOIN best USING (origin_loc) LEFT JOIN near USING (origin_loc, edits)
GROUP BY origin_loc, messages, items, edits
