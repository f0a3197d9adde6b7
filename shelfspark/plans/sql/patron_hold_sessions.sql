-- Hold sessions per patron: a gap over 30 minutes starts a new session.
WITH h AS (SELECT DISTINCT id, patron_record_id, record_id, placed_gmt FROM holds),
marked AS (
  SELECT *, CASE WHEN placed_gmt - lag(placed_gmt) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM h WINDOW w AS (PARTITION BY patron_record_id ORDER BY placed_gmt, id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY patron_record_id ORDER BY placed_gmt, id) AS session
  FROM marked)
SELECT patron_record_id, min(placed_gmt) AS session_start, max(placed_gmt) AS session_end,
       CAST(count(DISTINCT id) AS BIGINT) AS holds, CAST(count(DISTINCT record_id) AS BIGINT) AS records
FROM numbered GROUP BY patron_record_id, session
