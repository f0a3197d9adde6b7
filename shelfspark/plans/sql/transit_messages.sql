-- Every item message parsed: time text, time, origin, destination, age at 2026-01-14 12:00 UTC.
WITH m AS (
  SELECT varfield_id, record_id, content,
         split_part(content, ': IN', 1) AS time_text
  FROM varfield WHERE varfield_type_code = 'm'),
p AS (
  SELECT *, regexp_replace(trim(regexp_replace(time_text, ' +', ' ', 'g')), '^[^ ]+ ', '') AS bare,
         contains(trim(regexp_replace(time_text, ' +', ' ', 'g')), ' ') AS has_weekday
  FROM m)
SELECT varfield_id, record_id AS item_record_id, content AS message, time_text,
       CASE WHEN has_weekday THEN timezone('UTC', try_strptime(bare, '%b %d %Y %I:%M%p')) END AS message_time,
       split_part(split_part(content, 'from ', 2), ' to', 1) AS origin_loc,
       split_part(content, 'to ', 2) AS destination_loc,
       CAST(floor(epoch(TIMESTAMPTZ '2026-01-14 12:00:00+00'
             - CASE WHEN has_weekday THEN timezone('UTC', try_strptime(bare, '%b %d %Y %I:%M%p')) END)) AS BIGINT)
         AS age_seconds
FROM p
