-- Sending logins of in-transit messages matching no staff login.
WITH o AS (
  SELECT record_id, split_part(split_part(content, 'from ', 2), ' to', 1) AS origin_loc
  FROM varfield WHERE varfield_type_code = 'm' AND contains(content, 'IN TRANSIT'))
SELECT origin_loc, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT record_id) AS BIGINT) AS items,
       origin_loc IN (SELECT lower(name) FROM iii_user) OR lower(origin_loc) IN (SELECT lower(name) FROM iii_user)
         AS case_only
FROM o WHERE origin_loc NOT IN (SELECT name FROM iii_user)
GROUP BY origin_loc
