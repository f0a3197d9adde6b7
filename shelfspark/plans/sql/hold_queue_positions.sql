-- Each waiting hold's place in the queue of the title it counts for.
WITH h AS (SELECT DISTINCT id, patron_record_id, record_id, placed_gmt FROM holds WHERE status = '0'),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
mapped AS (
  SELECT h.*, CASE WHEN m.record_type_code = 'b' THEN h.record_id
                   WHEN m.record_type_code = 'i' THEN f.bib END AS bib
  FROM h LEFT JOIN record_metadata m ON m.id = h.record_id
  LEFT JOIN first_bib f ON f.item_record_id = h.record_id),
copies AS (
  SELECT l.bib_record_id AS bib, count(DISTINCT i.id) AS n
  FROM bib_record_item_record_link l JOIN item_record i ON i.id = l.item_record_id
  WHERE i.item_status_code NOT IN ('m', 'n', 'z', 't', 's', '$', 'd', '8', 'w', 'y') GROUP BY 1)
SELECT id AS hold_id, patron_record_id, bib AS bib_record_id,
       row_number() OVER (PARTITION BY bib ORDER BY placed_gmt, id) AS position,
       count(*) OVER (PARTITION BY bib) AS queue_length, coalesce(n, 0) AS copies
FROM mapped LEFT JOIN copies USING (bib) WHERE bib IS NOT NULL
