-- Distinct holds on each bib, on its linked items, and in either set.
WITH h AS (SELECT DISTINCT id, record_id FROM holds),
l AS (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link),
both_sets AS (
  SELECT h.record_id AS bib, h.id, 'bib' AS via FROM h
  UNION ALL
  SELECT l.bib_record_id, h.id, 'item' FROM h JOIN l ON l.item_record_id = h.record_id)
SELECT p.bib_record_id,
       CAST(count(DISTINCT CASE WHEN via = 'bib' THEN id END) AS BIGINT) AS bib_holds,
       CAST(count(DISTINCT CASE WHEN via = 'item' THEN id END) AS BIGINT) AS item_holds,
       CAST(count(DISTINCT id) AS BIGINT) AS total_holds
FROM bib_record_property p LEFT JOIN both_sets s ON s.bib = p.bib_record_id
GROUP BY p.bib_record_id
