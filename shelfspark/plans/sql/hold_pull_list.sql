-- Available copies with the longest-waiting hold that each can fill.
WITH h AS (
  SELECT DISTINCT id, record_id, placed_gmt, pickup_location_code FROM holds WHERE status = '0' AND NOT is_frozen),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
copies AS (
  SELECT i.id, barcode, location_code, bib FROM item_record i LEFT JOIN first_bib f ON f.item_record_id = i.id
  WHERE item_status_code = '-' AND i.id NOT IN (SELECT item_record_id FROM checkouts)),
queue AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt, id) AS place FROM h),
free AS (
  SELECT *, row_number() OVER (PARTITION BY bib ORDER BY id) AS place FROM copies
  WHERE id NOT IN (SELECT record_id FROM h)),
given AS (
  SELECT c.id, barcode, location_code, bib, q.id AS hold_id, pickup_location_code
  FROM copies c JOIN queue q ON q.record_id = c.id AND q.place = 1
  UNION ALL
  SELECT f.id, barcode, location_code, bib, q.id, pickup_location_code
  FROM free f JOIN queue q ON q.record_id = f.bib AND q.place = f.place)
SELECT g.id AS item_record_id, barcode, location_code, best_title AS title, hold_id, pickup_location_code
FROM given g LEFT JOIN bib_record_property p ON p.bib_record_id = g.bib
