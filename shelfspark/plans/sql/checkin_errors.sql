-- Items in transit and checked out, with messages older than 120 s at 2026-01-14 12:00 UTC.
WITH m AS (
  SELECT varfield_id, record_id, content,
         regexp_replace(trim(regexp_replace(split_part(content, ': IN', 1), ' +', ' ', 'g')), '^[^ ]+ ', '') AS bare,
         contains(trim(regexp_replace(split_part(content, ': IN', 1), ' +', ' ', 'g')), ' ') AS has_weekday
  FROM varfield WHERE varfield_type_code = 'm' AND contains(content, 'IN TRANSIT')),
parsed AS (
  SELECT *, CASE WHEN has_weekday THEN timezone('UTC', try_strptime(bare, '%b %d %Y %I:%M%p')) END AS message_time,
         split_part(split_part(content, 'from ', 2), ' to', 1) AS origin_loc,
         split_part(content, 'to ', 2) AS destination_loc
  FROM m),
h AS (SELECT DISTINCT id, record_id FROM holds)
SELECT i.barcode, u.name AS username, u.statistic_group_code_num AS checkin_stat_group_code,
       strftime(p.message_time, '%Y-%m-%d %H:%M:%S') || '+00' AS checkin_time,
       g.name AS checkout_stat_group_name, g.code AS checkout_stat_group_code,
       strftime(c.checkout_gmt, '%Y-%m-%d %H:%M:%S') || '+00' AS checkout_time,
       p.content AS message, p.origin_loc, p.destination_loc, h.id IS NOT NULL AS fulfilling_hold
FROM item_record i
JOIN checkouts c ON c.item_record_id = i.id
JOIN parsed p ON p.record_id = i.id
JOIN statistic_group g ON g.code = i.checkout_statistic_group_code_num
JOIN iii_user u ON u.name = p.origin_loc
LEFT JOIN h ON h.record_id = i.id
WHERE i.item_status_code = 't' AND p.message_time IS NOT NULL
  AND p.message_time < TIMESTAMPTZ '2026-01-14 12:00:00+00' - INTERVAL 120 SECOND
