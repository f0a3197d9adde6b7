-- Notified patrons whose card expires on 2026-02-13, with e-mail and name.
WITH p AS (
  SELECT * FROM patron_record
  WHERE CAST(expiration_date_gmt AS DATE) = DATE '2026-02-13' AND len(names) > 0
    AND ptype_code IN (1,2,3,4,5,6,7,8,10,11,12,110,301,302,303,304,305,306,307,308,310,311,312)),
e AS (SELECT record_id, min(content) AS email FROM varfield WHERE varfield_type_code = 'z' GROUP BY 1)
SELECT list_min([n.first_name FOR n IN p.names IF n.first_name IS NOT NULL]) AS first_name,
       list_min([n.last_name FOR n IN p.names IF n.last_name IS NOT NULL]) AS last_name,
       e.email, strftime(p.expiration_date_gmt, '%b %d, %Y') AS expires_on, p.id AS patron_id
FROM p JOIN e ON e.record_id = p.id
