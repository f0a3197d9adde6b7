-- Cards expiring on each of the 60 days after 2026-01-14, eligible and reachable patrons.
WITH days AS (SELECT CAST(d AS DATE) AS expiry_date
              FROM range(DATE '2026-01-15', DATE '2026-03-16', INTERVAL 1 DAY) t(d)),
e AS (SELECT record_id, min(content) AS email FROM varfield WHERE varfield_type_code = 'z' GROUP BY 1),
p AS (
  SELECT CAST(expiration_date_gmt AS DATE) AS expiry_date,
         ptype_code IN (1,2,3,4,5,6,7,8,10,11,12,110,301,302,303,304,305,306,307,308,310,311,312)
           AND e.record_id IS NOT NULL AND len(names) > 0 AS eligible,
         e.email IS NOT NULL AS has_email
  FROM patron_record LEFT JOIN e ON e.record_id = patron_record.id)
SELECT d.expiry_date, CAST(count(p.expiry_date) AS BIGINT) AS expiring,
       CAST(count(*) FILTER (WHERE p.eligible) AS BIGINT) AS eligible,
       CAST(count(*) FILTER (WHERE p.eligible AND p.has_email) AS BIGINT) AS reachable
FROM days d LEFT JOIN p ON p.expiry_date = d.expiry_date
GROUP BY d.expiry_date
