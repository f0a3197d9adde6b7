-- Distinct recent holds per bib (placed date after 2026-01-07), at least 2.
WITH h AS (SELECT DISTINCT id, record_id FROM holds WHERE CAST(placed_gmt AS DATE) > DATE '2026-01-07'),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
mapped AS (
  SELECT h.id, CASE WHEN m.record_type_code = 'b' THEN h.record_id
                    WHEN m.record_type_code = 'i' THEN f.bib END AS bib
  FROM h LEFT JOIN record_metadata m ON m.id = h.record_id
  LEFT JOIN first_bib f ON f.item_record_id = h.record_id)
SELECT bib AS bib_record_id, CAST(count(DISTINCT id) AS BIGINT) AS hold_count
FROM mapped WHERE bib IS NOT NULL GROUP BY bib HAVING count(DISTINCT id) >= 2
