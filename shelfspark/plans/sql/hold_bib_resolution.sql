-- Every distinct hold with the title it counts for.
WITH h AS (SELECT DISTINCT id, record_id, placed_gmt FROM holds),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1)
SELECT h.id AS hold_id, h.record_id, h.placed_gmt, m.record_type_code,
       CASE WHEN m.record_type_code = 'b' THEN h.record_id
            WHEN m.record_type_code = 'i' THEN f.bib END AS bib_record_id
FROM h LEFT JOIN record_metadata m ON m.id = h.record_id
LEFT JOIN first_bib f ON f.item_record_id = h.record_id
