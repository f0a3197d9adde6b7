-- Single-volume bibs qualified per library profile by copies or orders.
WITH l AS (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link),
vol AS (SELECT DISTINCT record_id FROM varfield WHERE varfield_type_code = 'v' AND content IS NOT NULL),
single AS (SELECT DISTINCT bib_record_id FROM l
           WHERE bib_record_id NOT IN (SELECT l2.bib_record_id FROM l l2 JOIN vol ON vol.record_id = l2.item_record_id)),
blm_items AS (SELECT DISTINCT l.bib_record_id FROM l JOIN item_record i ON i.id = l.item_record_id
              WHERE starts_with(i.location_code, 'blm') AND i.item_status_code IS NOT NULL
                AND i.item_status_code NOT IN ('w', '$', 'z')),
blm_orders AS (SELECT DISTINCT bib_record_id FROM order_record
               WHERE accounting_unit_code_num = 5 AND order_status_code IN ('o', 'q')),
con_items AS (SELECT DISTINCT l.bib_record_id FROM l JOIN item_record i ON i.id = l.item_record_id
              WHERE starts_with(i.location_code, 'co')),
con_orders AS (SELECT DISTINCT bib_record_id FROM order_record WHERE accounting_unit_code_num = 8)
SELECT 'blm' AS library, s.bib_record_id,
       s.bib_record_id IN (SELECT * FROM blm_items) AS via_items,
       s.bib_record_id IN (SELECT bib_record_id FROM blm_orders WHERE bib_record_id IS NOT NULL) AS via_orders
FROM single s
WHERE s.bib_record_id IN (SELECT * FROM blm_items) OR s.bib_record_id IN (SELECT * FROM blm_orders)
UNION ALL
SELECT 'con', s.bib_record_id,
       s.bib_record_id IN (SELECT * FROM con_items),
       s.bib_record_id IN (SELECT bib_record_id FROM con_orders WHERE bib_record_id IS NOT NULL)
FROM single s
WHERE s.bib_record_id IN (SELECT * FROM con_items) OR s.bib_record_id IN (SELECT * FROM con_orders)
