-- Patrons due a notice on 2026-02-13 who cannot get one.
WITH p AS (
  SELECT * FROM patron_record
  WHERE CAST(expiration_date_gmt AS DATE) = DATE '2026-02-13'
    AND ptype_code IN (1,2,3,4,5,6,7,8,10,11,12,110,301,302,303,304,305,306,307,308,310,311,312)),
e AS (SELECT record_id, min(content) AS email FROM varfield WHERE varfield_type_code = 'z' GROUP BY 1)
SELECT p.id AS patron_id, p.ptype_code,
       CASE WHEN e.email IS NULL THEN 'no_email' ELSE 'no_name' END AS reason
FROM p LEFT JOIN e ON e.record_id = p.id
WHERE e.email IS NULL OR len(p.names) = 0
