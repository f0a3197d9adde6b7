-- In-transit messages of stuck items whose time cannot be read.
WITH m AS (
  SELECT varfield_id, record_id, content,
         regexp_replace(trim(regexp_replace(split_part(content, ': IN', 1), ' +', ' ', 'g')), '^[^ ]+ ', '') AS bare,
         contains(trim(regexp_replace(split_part(content, ': IN', 1), ' +', ' ', 'g')), ' ') AS has_weekday
  FROM varfield WHERE varfield_type_code = 'm' AND contains(content, 'IN TRANSIT'))
SELECT i.id AS item_record_id, m.varfield_id, m.content AS message
FROM item_record i JOIN checkouts c ON c.item_record_id = i.id JOIN m ON m.record_id = i.id
WHERE i.item_status_code = 't'
  AND (NOT m.has_weekday OR try_strptime(m.bare, '%b %d %Y %I:%M%p') IS NULL)
