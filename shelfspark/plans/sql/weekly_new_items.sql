-- The weekly new-items report as of 2026-01-14, in the naive fan-out shape.
WITH new_item AS (
  SELECT * FROM item_record WHERE CAST(record_creation_date_gmt AS DATE) >= DATE '2026-01-01'),
cn AS (SELECT DISTINCT record_id, upper(index_entry) AS call_number FROM phrase_entry WHERE index_tag = 'c'),
rows_ AS (
  SELECT l.bib_record_id AS bib, m.record_num, i.location_code, cn.call_number, p.best_author, p.best_title,
         i.id AS item_id, i.barcode, i.item_status_code
  FROM new_item i
  JOIN bib_record_item_record_link l ON l.item_record_id = i.id
  JOIN record_metadata m ON m.id = l.bib_record_id AND m.record_type_code = 'b'
  JOIN bib_record_property p ON p.bib_record_id = l.bib_record_id
  JOIN cn ON cn.record_id = i.id),
series AS (SELECT record_id AS bib, string_agg(DISTINCT index_entry, ' | ' ORDER BY index_entry) AS series
           FROM phrase_entry WHERE index_tag = 't' AND varfield_type_code = 's' AND index_entry IS NOT NULL GROUP BY 1),
orders AS (SELECT bib_record_id AS bib, count(DISTINCT id) AS n FROM order_record
           WHERE order_status_code = 'o' GROUP BY 1),
grouped AS (
  SELECT r.bib, r.record_num, r.location_code, r.call_number, r.best_author, r.best_title,
         string_agg(DISTINCT r.barcode, ' ' ORDER BY r.barcode) AS barcodes,
         count(DISTINCT CASE WHEN r.item_status_code IS NOT NULL
               AND r.item_status_code NOT IN ('m','n','z','t','s','$','d','8','w','y') THEN r.item_id END) AS item_count,
         list(DISTINCT r.item_id) AS items
  FROM rows_ r GROUP BY ALL)
SELECT 'b' || g.record_num || 'a' AS bib_number, g.location_code, g.call_number, g.best_author AS author,
       g.best_title AS title, g.barcodes, s.series, CAST(g.item_count AS BIGINT) AS item_count,
       CAST(coalesce(o.n, 0) AS BIGINT) AS order_count,
       CAST((SELECT count(DISTINCT h.id) FROM holds h
             WHERE h.record_id = g.bib OR list_contains(g.items, h.record_id)) AS BIGINT) AS hold_count
FROM grouped g LEFT JOIN series s ON s.bib = g.bib LEFT JOIN orders o ON o.bib = g.bib
