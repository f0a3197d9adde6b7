-- Titles with over four holds for each copy owned or on order.
WITH h AS (SELECT DISTINCT id, record_id FROM holds),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
wanted AS (
  SELECT CASE WHEN m.record_type_code = 'b' THEN h.record_id
              WHEN m.record_type_code = 'i' THEN f.bib END AS bib, count(*) AS holds
  FROM h JOIN record_metadata m ON m.id = h.record_id LEFT JOIN first_bib f ON f.item_record_id = h.record_id
  GROUP BY 1),
owned AS (
  SELECT l.bib_record_id AS bib, count(DISTINCT i.id) AS copies
  FROM bib_record_item_record_link l JOIN item_record i ON i.id = l.item_record_id
  WHERE i.item_status_code NOT IN ('m', 'n', 'z', 't', 's', '$', 'd', '8', 'w', 'y') GROUP BY 1),
ordered AS (SELECT bib_record_id AS bib, sum(copies) AS on_order FROM order_record WHERE order_status_code = 'o' GROUP BY 1),
counts AS (
  SELECT p.bib_record_id, p.best_title AS title, CAST(coalesce(holds, 0) AS BIGINT) AS holds,
         CAST(coalesce(copies, 0) AS BIGINT) AS copies, CAST(coalesce(on_order, 0) AS BIGINT) AS on_order
  FROM bib_record_property p LEFT JOIN wanted w ON w.bib = p.bib_record_id
  LEFT JOIN owned o ON o.bib = p.bib_record_id LEFT JOIN ordered r ON r.bib = p.bib_record_id)
SELECT *, (holds + 3) // 4 - copies - on_order AS copies_to_buy FROM counts
WHERE holds > 4 * (copies + on_order)
