-- Open orders of 2025-10-15 or earlier without a copy added since, with the waiting holds on their title.
WITH first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
waiting AS (
  SELECT CASE WHEN m.record_type_code = 'b' THEN h.record_id WHEN m.record_type_code = 'i' THEN f.bib END AS bib, count(DISTINCT h.id) AS n
  FROM holds h LEFT JOIN record_metadata m ON m.id = h.record_id LEFT JOIN first_bib f ON f.item_record_id = h.record_id
  WHERE h.status = '0' GROUP BY 1)
SELECT o.id AS order_record_id, o.bib_record_id, p.best_title AS title, o.location_code, o.copies,
       CAST(date_diff('day', CAST(o.order_date_gmt AS DATE), DATE '2026-01-14') AS INTEGER) AS days_open,
       CAST(coalesce(w.n, 0) AS BIGINT) AS holds
FROM order_record o LEFT JOIN bib_record_property p ON p.bib_record_id = o.bib_record_id LEFT JOIN waiting w ON w.bib = o.bib_record_id
WHERE o.order_status_code = 'o' AND CAST(o.order_date_gmt AS DATE) <= DATE '2025-10-15'
  AND NOT EXISTS (SELECT 1 FROM bib_record_item_record_link l JOIN item_record i ON i.id = l.item_record_id
                  WHERE l.bib_record_id = o.bib_record_id AND i.record_creation_date_gmt >= o.order_date_gmt)
